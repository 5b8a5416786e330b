-- Every readable shape of every layer, as parts of paths of [x, y] vertices.
WITH texts AS (
    SELECT 'landmarks' AS layer, landmark_id::VARCHAR AS id, the_geom AS wkt FROM landmarks
    UNION ALL SELECT 'footprints', footprint_id::VARCHAR, the_geom FROM footprints
    UNION ALL SELECT 'map', element_type || '/' || feature_id, geom_wkt FROM map_features
    UNION SELECT 'chicago', md5(the_geom), the_geom FROM chicago_districts
), outlined AS (
    SELECT *, regexp_extract(wkt, '^[A-Z]+') AS kind,
           regexp_replace(wkt, '([-+]?[\d.]+(?:[eE][-+]?\d+)?)\s+([-+]?[\d.]+(?:[eE][-+]?\d+)?)', '<\1;\2>', 'g') AS paired
    FROM texts
), listed AS (
    SELECT *, regexp_replace(regexp_replace(paired, '<[^>]*>', 'v', 'g'), '\s', '', 'g') AS outline,
           translate(regexp_replace(paired, '^[A-Z]+', ''), '()<>;', '[][],') AS list
    FROM outlined
), parsed AS (
    SELECT layer, id, kind, CASE
        WHEN regexp_full_match(outline, 'POINT\(v\)|LINESTRING\(v(,v)+\)') THEN [[try_cast(list AS DOUBLE[][])]]
        WHEN regexp_full_match(outline, 'MULTIPOINT\(v(,v)*\)') THEN [[[v] FOR v IN try_cast(list AS DOUBLE[][])]]
        WHEN regexp_full_match(outline, 'MULTIPOINT\(\(v\)(,\(v\))*\)|(POLYGON|MULTILINESTRING)\(\(v(,v)+\)(,\(v(,v)+\))*\)')
            THEN [try_cast(list AS DOUBLE[][][])]
        WHEN regexp_full_match(outline, 'MULTIPOLYGON\((\(\(v(,v)+\)(,\(v(,v)+\))*\),?)+\)')
            THEN try_cast(list AS DOUBLE[][][][])
        END AS parts
    FROM listed
    UNION ALL
    SELECT 'nyc', boro_cd::VARCHAR, upper(geom_json ->> 'type'), CASE geom_json ->> 'type'
        WHEN 'Polygon' THEN [try_cast(geom_json ->> 'coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast(geom_json ->> 'coordinates' AS DOUBLE[][][][]) END
    FROM (SELECT * FROM nyc_districts WHERE json_valid(geom_json))
), measured AS (
    SELECT *, kind LIKE '%POLYGON' AS areal,
           [v[1] FOR v IN flatten(flatten(parts))] AS xs, [v[2] FOR v IN flatten(flatten(parts))] AS ys
    FROM parsed
)
SELECT layer, id, kind, areal, parts, len(xs) AS vertices,
       list_min(xs) AS xmin, list_min(ys) AS ymin, list_max(xs) AS xmax, list_max(ys) AS ymax
FROM measured
WHERE len(xs) > 0 AND list_bool_and([coalesce(isfinite(v), false) FOR v IN xs || ys])
  AND (NOT areal OR list_bool_and([len(ring) >= 4 AND ring[1] = ring[-1] FOR ring IN flatten(parts)]))
