SELECT f.*, t.other_id::BIGINT AS district
FROM footprints f JOIN touching t ON t.layer = 'footprints' AND t.id = f.footprint_id::VARCHAR AND t.other_layer = 'nyc'
