SELECT l.*, t.other_id::BIGINT AS district
FROM landmarks l JOIN touching t ON t.layer = 'landmarks' AND t.id = l.landmark_id::VARCHAR AND t.other_layer = 'nyc'
