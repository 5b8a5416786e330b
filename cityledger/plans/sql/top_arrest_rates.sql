SELECT row_number() OVER (ORDER BY avg(arrest::DOUBLE) DESC, primary_type)::INT AS type_rank,
       primary_type, count(*) AS incident_count, avg(arrest::DOUBLE) AS arrest_rate
FROM chicago_crimes
WHERE primary_type IS NOT NULL AND arrest IS NOT NULL
GROUP BY primary_type
QUALIFY type_rank <= 10
