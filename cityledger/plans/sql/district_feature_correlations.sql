WITH observations AS (
    SELECT (SELECT count(*) FROM placed_complaints WHERE district = boro_cd) AS complaints,
           (SELECT count(*)::DOUBLE FROM placed_cameras WHERE district = boro_cd) AS cameras,
           (SELECT count(*)::DOUBLE FROM placed_footprints WHERE district = boro_cd) AS buildings,
           (SELECT count(*)::DOUBLE FROM placed_landmarks WHERE district = boro_cd) AS landmarks,
           (SELECT avg(height_roof) FROM placed_footprints WHERE district = boro_cd AND isfinite(height_roof)) AS avg_height_roof,
           (SELECT avg((r + g + b) / 3) FROM district_pixels WHERE district = boro_cd) AS brightness_avg
    FROM nyc_districts
)
SELECT feature, count(value) AS district_count, nullif(corr(value, complaints), 'nan'::DOUBLE) AS correlation
FROM observations UNPIVOT INCLUDE NULLS (value FOR feature IN (cameras, buildings, landmarks, avg_height_roof, brightness_avg))
GROUP BY feature
