SELECT district, crime_year, crime_month, count(*) AS total_crimes_dist FROM placed_complaints GROUP BY ALL
