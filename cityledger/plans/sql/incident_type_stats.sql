SELECT primary_type, year(ts)::INT AS incident_year, monthname(ts) AS month_name, count(*) AS all_crimes,
       avg(latitude) AS latitude_mean, avg(longitude) AS longitude_mean,
       stddev_samp(latitude) AS latitude_std, stddev_samp(longitude) AS longitude_std,
       avg(arrest::INT) AS arrest_mean, avg(domestic::INT) AS domestic_mean, avg(year(ts)) AS year_mean
FROM timed_incidents
GROUP BY ALL
