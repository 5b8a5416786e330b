-- The polygons that cover each point of interest: it lies on an edge, or an odd number of edges pass east of it.
WITH probes AS (
    SELECT unnest(['nyc', 'map']) AS layer, longitude AS x, latitude AS y FROM complaints
    UNION SELECT unnest(['nyc', 'map']), longitude, latitude FROM arrests
    UNION SELECT 'nyc', longitude, latitude FROM cameras
    UNION SELECT 'chicago', longitude, latitude FROM chicago_crimes
    UNION SELECT unnest(['nyc', 'map', 'footprints', 'landmarks']), path[1][1], path[1][2]
    FROM (SELECT unnest(flatten(parts)) AS path FROM shapes)
), candidates AS (
    SELECT s.layer, s.id, p.x, p.y
    FROM probes p JOIN shapes s ON s.layer = p.layer AND p.x BETWEEN s.xmin AND s.xmax AND p.y BETWEEN s.ymin AND s.ymax
    WHERE s.areal
), sides AS (
    SELECT c.*, e.part, x1, y1, x2, y2, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM candidates c JOIN edges e ON e.layer = c.layer AND e.id = c.id AND y BETWEEN least(y1, y2) AND greatest(y1, y2)
)
SELECT DISTINCT layer, id, x, y
FROM sides
GROUP BY layer, id, part, x, y
HAVING bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
    OR count(*) FILTER ((y1 > y) != (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1
