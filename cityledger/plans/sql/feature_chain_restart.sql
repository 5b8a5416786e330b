WITH coloured AS (
    SELECT * FROM placed_complaints SEMI JOIN district_pixels USING (district)
), covered AS (
    SELECT * FROM coloured QUALIFY count(DISTINCT crime_month) OVER (PARTITION BY district, crime_year) > 4
)
SELECT 'placed' AS stage, count(*) AS row_count, count(DISTINCT district) AS district_count FROM placed_complaints
UNION ALL SELECT 'coloured', count(*), count(DISTINCT district) FROM coloured
UNION ALL SELECT 'covered', count(*), count(DISTINCT district) FROM covered
