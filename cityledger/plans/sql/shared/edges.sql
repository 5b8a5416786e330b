-- The edges of every shape. A lone vertex is an edge of no length.
WITH parts AS (
    SELECT layer, id, areal, generate_subscripts(parts, 1) AS part, unnest(parts) AS paths FROM shapes
), paths AS (
    SELECT layer, id, areal, part, unnest(paths) AS path FROM parts
), ends AS (
    SELECT layer, id, areal, part,
           unnest(if(len(path) = 1, path, path[:-2])) AS a, unnest(if(len(path) = 1, path, path[2:])) AS b
    FROM paths
)
SELECT layer, id, areal, part, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2 FROM ends
