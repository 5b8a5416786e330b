SELECT id, city, district, primary_type,
       CASE WHEN NOT regexp_full_match(iucr, '[\s\v\x{85}\pZ]*(0000)?[\s\v\x{85}\pZ]*') THEN iucr
            WHEN ky_cd != 0 THEN ky_cd::VARCHAR END AS crime_code,
       ts AS incident_ts, year(ts)::INT AS incident_year, monthname(ts) AS month_name, day(ts)::INT AS incident_day,
       isodow(ts)::INT AS weekday_num, dayname(ts) AS weekday_name
FROM timed_incidents
