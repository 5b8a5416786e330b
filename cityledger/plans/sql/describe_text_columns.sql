WITH frequencies AS (
    SELECT column_name, value, count(value) AS n
    FROM (SELECT COLUMNS(* EXCLUDE (id, beat, district, ward, community_area, x_coordinate, y_coordinate, crime_year,
                                    latitude, longitude))::VARCHAR
          FROM (FROM chicago_crimes UNION ALL BY NAME SELECT NULL::BIGINT AS id))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, if(column_name IN ('arrest', 'domestic'), 'boolean', 'string') AS data_type,
       sum(n)::BIGINT AS value_count, count(value) AS unique_count,
       first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
FROM frequencies
GROUP BY column_name
