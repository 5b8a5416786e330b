WITH numbers AS (
    SELECT column_name, if(isfinite(value), value, NULL) AS value
    FROM (SELECT COLUMNS('^(id|beat|district|ward|community_area|._coordinate|crime_year|latitude|longitude)$')::DOUBLE
          FROM (FROM chicago_crimes UNION ALL BY NAME SELECT NULL::BIGINT AS id))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       CASE WHEN column_name IN ('id', 'district') THEN 'bigint' WHEN column_name LIKE '%itude' THEN 'double' ELSE 'int' END AS data_type,
       count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value / unit) * max(unit) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max_value
FROM (SELECT *, greatest(max(abs(value)) OVER (PARTITION BY column_name), 1) AS unit FROM numbers)
GROUP BY column_name
