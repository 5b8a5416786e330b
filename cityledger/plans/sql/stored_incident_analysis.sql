SELECT city, district, year(ts)::INT AS incident_year,
       CASE WHEN NOT regexp_full_match(iucr, '[\s\v\x{85}\pZ]*(0000)?[\s\v\x{85}\pZ]*') THEN iucr
            WHEN ky_cd != 0 THEN ky_cd::VARCHAR END AS crime_code,
       count(*) AS incident_count,
       count(*) / sum(count(*)) OVER (PARTITION BY city, district, incident_year) AS code_share,
       avg(arrest::INT) AS arrest_mean
FROM timed_incidents
GROUP BY city, district, incident_year, crime_code
