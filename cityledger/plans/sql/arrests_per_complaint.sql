WITH c AS (
    SELECT district, crime_year, crime_month, count(*) AS n FROM placed_complaints WHERE crime_year IS NOT NULL GROUP BY ALL
), a AS (
    SELECT district, arrest_year AS crime_year, arrest_month AS crime_month, count(*) AS n
    FROM placed_arrests WHERE arrest_year IS NOT NULL GROUP BY ALL
)
SELECT district, crime_year, crime_month, coalesce(c.n, 0) AS complaint_count, coalesce(a.n, 0) AS arrest_count,
       coalesce(a.n, 0) / c.n AS arrests_per_complaint
FROM c FULL JOIN a USING (district, crime_year, crime_month)
