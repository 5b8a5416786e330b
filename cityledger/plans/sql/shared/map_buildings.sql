SELECT *, element_type || '/' || feature_id AS id, [tag FOR tag IN tag_list IF tag.v IS NOT NULL] AS tags
FROM map_features
WHERE len([tag FOR tag IN tag_list IF tag.k = 'building' AND tag.v IS NOT NULL]) > 0
