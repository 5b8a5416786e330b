SELECT district, crime_year, crime_month, count(*) AS total_crimes_dist, count(*) FILTER (law_cat_cd = 'F') AS felonies
FROM placed_complaints
WHERE crime_year IS NOT NULL
GROUP BY ALL
