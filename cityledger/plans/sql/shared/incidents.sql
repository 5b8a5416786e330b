SELECT arrest_key AS id, arrest_date AS date_text, district, ofns_desc AS description, perp_race AS race,
       age_group AS age, perp_sex AS sex, x_coord_cd AS x_coordinate, y_coord_cd AS y_coordinate, latitude, longitude,
       pd_cd, pd_desc, ky_cd, law_code, law_cat_cd, arrest_boro, arrest_precinct, jurisdiction_code, lon_lat
FROM placed_arrests
UNION ALL BY NAME
SELECT * FROM placed_crimes
