WITH points AS (
    SELECT longitude AS x, latitude AS y, count(*) FILTER (NOT is_arrest) AS complaints, count(*) FILTER (is_arrest) AS arrests
    FROM (SELECT longitude, latitude, false AS is_arrest FROM complaints UNION ALL SELECT longitude, latitude, true FROM arrests)
    WHERE isfinite(longitude + latitude) AND abs(longitude) <= 180 AND abs(latitude) <= 90
    GROUP BY ALL
), hexagon_rows AS (
    SELECT *, floor(y / 0.0075)::INT + unnest([-1, 0, 1, 2]) AS hex_r FROM points
), candidates AS (
    SELECT *, floor(x / (0.005 * sqrt(3)) - hex_r / 2)::INT + unnest([-1, 0, 1, 2]) AS hex_q FROM hexagon_rows
), nearest AS (
    SELECT *, 0.005 * sqrt(3) * (hex_q + hex_r / 2) AS centre_longitude, 0.0075::DOUBLE * hex_r AS centre_latitude
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY (x - centre_longitude) ** 2 + (y - centre_latitude) ** 2) = 1
)
SELECT hex_q, hex_r, centre_longitude, centre_latitude,
       sum(complaints)::BIGINT AS complaint_count, sum(arrests)::BIGINT AS arrest_count
FROM nearest
GROUP BY ALL
