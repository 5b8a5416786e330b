SELECT footprint_id, feature_id, element_type, construction_year, [g.v FOR g IN tags IF g.k = 'building'][1] AS building,
       count(*) OVER (PARTITION BY footprint_id) AS match_count
FROM footprints f
JOIN touching t ON t.layer = 'footprints' AND t.id = f.footprint_id::VARCHAR AND t.other_layer = 'map'
JOIN map_buildings b ON b.id = t.other_id
