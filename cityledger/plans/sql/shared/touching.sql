-- Pairs of shapes that share a point: two edges meet, or one covers the start of a path of the other.
WITH candidates AS (
    SELECT a.layer, a.id, b.layer AS other_layer, b.id AS other_id, a.xmin, a.ymin, a.xmax, a.ymax
    FROM shapes a JOIN shapes b ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
    WHERE (a.layer IN ('landmarks', 'footprints', 'map') AND b.layer = 'nyc') OR (a.layer = 'footprints' AND b.layer = 'map')
), nearby AS MATERIALIZED (
    SELECT c.*, x1, y1, x2, y2
    FROM candidates c JOIN edges e ON e.layer = c.other_layer AND e.id = c.other_id
    WHERE least(x1, x2) <= xmax AND greatest(x1, x2) >= xmin AND least(y1, y2) <= ymax AND greatest(y1, y2) >= ymin
), starts AS (
    SELECT layer, id, path[1][1] AS x, path[1][2] AS y FROM (SELECT layer, id, unnest(flatten(parts)) AS path FROM shapes)
), held AS (
    SELECT s.layer, s.id, c.layer AS other_layer, c.id AS other_id FROM starts s JOIN covering c USING (x, y)
)
SELECT b.layer, b.id, b.other_layer, b.other_id
FROM nearby b JOIN edges a USING (layer, id)
WHERE least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
  AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
  AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
    * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
  AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
    * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
UNION
SELECT layer, id, other_layer, other_id
FROM (SELECT * FROM held UNION ALL SELECT other_layer, other_id, layer, id FROM held)
SEMI JOIN candidates USING (layer, id, other_layer, other_id)
