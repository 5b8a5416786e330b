WITH spots AS (
    SELECT longitude AS x, latitude AS y, district, false AS is_arrest FROM placed_complaints
    UNION ALL SELECT longitude, latitude, district, true FROM placed_arrests
), inside AS (
    SELECT id, district, count(*) FILTER (NOT is_arrest) AS complaint_count, count(*) FILTER (is_arrest) AS arrest_count
    FROM spots JOIN covering USING (x, y) WHERE layer = 'map' GROUP BY ALL
), measures AS (
    SELECT other_id AS id, count(*) AS footprint_count,
           avg(height_roof) FILTER (isfinite(height_roof)) AS avg_height_roof,
           avg(ground_elevation) FILTER (isfinite(ground_elevation)) AS avg_ground_elevation,
           avg(construction_year) AS avg_construction_year
    FROM footprints JOIN touching ON layer = 'footprints' AND id = footprint_id::VARCHAR AND other_layer = 'map'
    GROUP BY other_id
), located AS (
    SELECT id, other_id::BIGINT AS district
    FROM touching JOIN shapes USING (layer, id) WHERE layer = 'map' AND other_layer = 'nyc' AND areal
)
SELECT feature_id, element_type, district,
       [t.v FOR t IN tags IF t.k = 'building'][1] AS building,
       [t.v FOR t IN tags IF t.k = 'building:levels'][1] AS building_levels,
       [t.v FOR t IN tags IF t.k = 'amenity'][1] AS amenity,
       coalesce(complaint_count, 0) AS complaint_count, coalesce(arrest_count, 0) AS arrest_count,
       coalesce(footprint_count, 0) AS footprint_count, avg_height_roof, avg_ground_elevation, avg_construction_year
FROM map_buildings JOIN located USING (id) LEFT JOIN inside USING (id, district) LEFT JOIN measures USING (id)
