SELECT camera_id, district, latitude, longitude, count(*) OVER (PARTITION BY district) AS cameras_in_district
FROM placed_cameras
