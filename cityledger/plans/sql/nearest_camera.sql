WITH points AS (
    SELECT is_camera, id, round(longitude * 1e6)::BIGINT AS x, round(latitude * 1e6)::BIGINT AS y
    FROM (SELECT false AS is_camera, cmplnt_num AS id, longitude, latitude FROM complaints
          UNION ALL SELECT true, camera_id, longitude, latitude FROM cameras)
    WHERE isfinite(longitude + latitude) AND abs(longitude) <= 180 AND abs(latitude) <= 90
), nearest AS (
    SELECT s.x, s.y, c.id AS camera_id, (s.x - c.x) * (s.x - c.x) + (s.y - c.y) * (s.y - c.y) AS squared
    FROM (SELECT DISTINCT x, y FROM points) s JOIN points c ON c.is_camera AND c.x BETWEEN s.x - 10000 AND s.x + 10000
    WHERE squared <= 100000000
    QUALIFY row_number() OVER (PARTITION BY s.x, s.y ORDER BY squared, c.id) = 1
)
SELECT id AS cmplnt_num, camera_id, sqrt(squared) / 1e6 AS distance
FROM points LEFT JOIN nearest USING (x, y)
WHERE NOT is_camera
