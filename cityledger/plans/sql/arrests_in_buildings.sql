SELECT arrest_key, district, feature_id AS building_id, element_type, arrest_date, ofns_desc,
       [t.v FOR t IN tags IF t.k = 'building'][1] AS building,
       [t.v FOR t IN tags IF t.k = 'height'][1] AS height,
       [t.v FOR t IN tags IF t.k = 'building:levels'][1] AS building_levels,
       [t.v FOR t IN tags IF t.k = 'addr:street'][1] AS addr_street,
       [t.v FOR t IN tags IF t.k = 'addr:postcode'][1] AS addr_postcode,
       [t.v FOR t IN tags IF t.k = 'amenity'][1] AS amenity
FROM placed_arrests a
JOIN covering c ON c.layer = 'map' AND c.x = a.longitude AND c.y = a.latitude
JOIN map_buildings b ON b.id = c.id AND b.geom_wkt LIKE 'POLYGON ((%'
