SELECT DISTINCT arrest_key, district, day AS arrest_day, ofns_desc
FROM arrests LEFT JOIN nyc_points USING (longitude, latitude) LEFT JOIN times ON text = arrest_date
