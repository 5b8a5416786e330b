SELECT footprint_id, district, construction_year, ground_elevation, height_roof, geometry_source, last_status_type
FROM placed_footprints
