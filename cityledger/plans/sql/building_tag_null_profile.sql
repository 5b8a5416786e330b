SELECT tag.k AS tag_key, count(DISTINCT id) AS filled_count,
       (SELECT count(*) FROM map_buildings) - count(DISTINCT id) AS null_count,
       (SELECT count(*) FROM map_buildings) AS row_count
FROM (SELECT id, unnest(tags) AS tag FROM map_buildings)
WHERE tag.k IS NOT NULL
GROUP BY tag.k
