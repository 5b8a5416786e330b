SELECT row_number() OVER (ORDER BY count(*) DESC, district)::INT AS district_rank, district, count(*) AS incident_count
FROM incidents
WHERE district IS NOT NULL
GROUP BY district
QUALIFY district_rank <= 45
