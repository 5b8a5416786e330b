SELECT district, crime_year, crime_month, count(*) AS total_crimes_dist,
       count(*) FILTER (year(day) * 12 + month(day) > crime_year * 12 + crime_month) AS late_crimes
FROM placed_complaints LEFT JOIN times ON text = rpt_dt
WHERE crime_year IS NOT NULL
GROUP BY ALL
