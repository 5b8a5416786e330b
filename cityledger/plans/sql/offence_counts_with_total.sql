SELECT DISTINCT district, arrest_year, arrest_month, ofns_desc,
       count(*) OVER (PARTITION BY district, arrest_year, arrest_month, ofns_desc) AS crime_count,
       count(*) OVER (PARTITION BY district, arrest_year, arrest_month) AS total_crimes
FROM placed_arrests
WHERE arrest_year IS NOT NULL
