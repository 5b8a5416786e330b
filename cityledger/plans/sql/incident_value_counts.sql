SELECT column_name, column_value, count(*) AS incident_count
FROM (SELECT unnest(['city', 'year', 'weekday', 'race', 'sex', 'arrest', 'primary_type', 'district']) AS column_name,
             unnest([city, year(ts)::VARCHAR, dayname(ts), race, sex, arrest::VARCHAR, primary_type, district::VARCHAR]) AS column_value
      FROM timed_incidents)
GROUP BY ALL
