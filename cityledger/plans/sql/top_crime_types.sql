SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY count(*) DESC, primary_type)::INT AS type_rank,
       primary_type, count(*) AS incident_count
FROM (SELECT primary_type, unnest(if(arrest, ['all', 'arrests'], ['all'])) AS ranking FROM chicago_crimes)
WHERE primary_type IS NOT NULL
GROUP BY ranking, primary_type
QUALIFY type_rank <= 25
