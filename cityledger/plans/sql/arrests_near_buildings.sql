WITH candidates AS (
    SELECT p.x, p.y, s.id
    FROM (SELECT DISTINCT longitude AS x, latitude AS y FROM arrests) p
    JOIN shapes s ON x BETWEEN xmin - 0.001 AND xmax + 0.001 AND y BETWEEN ymin - 0.001 AND ymax + 0.001
    WHERE s.layer = 'map' AND s.areal
), feet AS (
    SELECT c.*, x1, y1, x2, y2, if(x1 = x2 AND y1 = y2, 0, least(1, greatest(0,
               ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / ((x2 - x1) ** 2 + (y2 - y1) ** 2)))) AS along
    FROM candidates c JOIN edges e ON e.layer = 'map' AND e.id = c.id
), distances AS (
    SELECT x, y, id, min(distance) AS distance
    FROM (SELECT x, y, id, sqrt((x - x1 - along * (x2 - x1)) ** 2 + (y - y1 - along * (y2 - y1)) ** 2) AS distance FROM feet
          UNION ALL SELECT x, y, id, 0 FROM covering WHERE layer = 'map')
    GROUP BY ALL
)
SELECT arrest_key, feature_id, element_type, distance
FROM arrests JOIN distances ON x = longitude AND y = latitude JOIN map_buildings USING (id)
WHERE distance <= 0.0001125
