WITH kept AS (
    SELECT b.*, [{'k': replace(t.k, ':', '_'), 'v': t.v} FOR t IN tags] AS named
    FROM map_buildings b
    JOIN shapes s ON s.layer = 'map' AND s.id = b.id AND s.areal
    SEMI JOIN touching p ON p.layer = 'map' AND p.id = b.id
)
SELECT feature_id, element_type, ntile(5) OVER (ORDER BY element_type, feature_id)::INT AS export_part, geom_wkt,
       [t.v FOR t IN named IF t.k = 'building'][1] AS building,
       [t.v FOR t IN named IF t.k = 'height'][1] AS height,
       [t.v FOR t IN named IF t.k = 'building_levels'][1] AS building_levels,
       [t.v FOR t IN named IF t.k = 'building_use'][1] AS building_use,
       [t.v FOR t IN named IF t.k = 'building_material'][1] AS building_material,
       [t.v FOR t IN named IF t.k = 'roof_material'][1] AS roof_material,
       [t.v FOR t IN named IF t.k = 'roof_shape'][1] AS roof_shape,
       [t.v FOR t IN named IF t.k = 'roof_height'][1] AS roof_height,
       [t.v FOR t IN named IF t.k = 'addr_housenumber'][1] AS addr_housenumber,
       [t.v FOR t IN named IF t.k = 'addr_street'][1] AS addr_street,
       [t.v FOR t IN named IF t.k = 'addr_postcode'][1] AS addr_postcode,
       [t.v FOR t IN named IF t.k = 'addr_city'][1] AS addr_city,
       [t.v FOR t IN named IF t.k = 'addr_state'][1] AS addr_state,
       [t.v FOR t IN named IF t.k = 'addr_country'][1] AS addr_country,
       [t.v FOR t IN named IF t.k = 'addr_district'][1] AS addr_district,
       [t.v FOR t IN named IF t.k = 'addr_suburb'][1] AS addr_suburb,
       [t.v FOR t IN named IF t.k = 'addr_block'][1] AS addr_block,
       [t.v FOR t IN named IF t.k = 'amenity'][1] AS amenity,
       [t.v FOR t IN named IF t.k = 'shop'][1] AS shop,
       [t.v FOR t IN named IF t.k = 'office'][1] AS office,
       [t.v FOR t IN named IF t.k = 'leisure'][1] AS leisure,
       [t.v FOR t IN named IF t.k = 'healthcare'][1] AS healthcare,
       [t.v FOR t IN named IF t.k = 'tourism'][1] AS tourism,
       [t.v FOR t IN named IF t.k = 'historic'][1] AS historic,
       [t.v FOR t IN named IF t.k = 'memorial'][1] AS memorial,
       [t.v FOR t IN named IF t.k = 'religion'][1] AS religion,
       [t.v FOR t IN named IF t.k = 'denomination'][1] AS denomination,
       [t.v FOR t IN named IF t.k = 'man_made'][1] AS man_made,
       [t.v FOR t IN named IF t.k = 'industrial'][1] AS industrial,
       [t.v FOR t IN named IF t.k = 'landuse'][1] AS landuse,
       [t.v FOR t IN named IF t.k = 'lit'][1] AS lit,
       [t.v FOR t IN named IF t.k = 'access'][1] AS access,
       [t.v FOR t IN named IF t.k = 'wheelchair'][1] AS wheelchair,
       [t.v FOR t IN named IF t.k = 'entrance'][1] AS entrance,
       [t.v FOR t IN named IF t.k = 'nycdoitt_bin'][1] AS nycdoitt_bin,
       [t.v FOR t IN named IF t.k = 'source'][1] AS source,
       [t.v FOR t IN named IF t.k = 'start_date'][1] AS start_date,
       [t.v FOR t IN named IF t.k = 'year_of_construction'][1] AS year_of_construction,
       [t.v FOR t IN named IF t.k = 'building_start_date'][1] AS building_start_date,
       [t.v FOR t IN named IF t.k = 'historic_civilization'][1] AS historic_civilization,
       [t.v FOR t IN named IF t.k = 'opening_hours'][1] AS opening_hours,
       [t.v FOR t IN named IF t.k = 'usage'][1] AS usage,
       [t.v FOR t IN named IF t.k = 'residential'][1] AS residential,
       [t.v FOR t IN named IF t.k = 'building_flats'][1] AS building_flats,
       [t.v FOR t IN named IF t.k = 'surface'][1] AS surface,
       [t.v FOR t IN named IF t.k = 'material'][1] AS material
FROM kept
