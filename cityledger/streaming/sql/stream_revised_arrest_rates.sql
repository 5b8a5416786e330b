SELECT primary_type, count(*) AS crime_count, count(*) FILTER (arrest) AS arrest_count, avg(arrest::INT) AS arrest_rate
FROM latest_crimes
GROUP BY ALL
