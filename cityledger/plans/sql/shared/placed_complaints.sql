SELECT c.*, p.district, year(t.day)::INT AS crime_year, month(t.day)::INT AS crime_month, day(t.day)::INT AS crime_day
FROM complaints c JOIN nyc_points p USING (longitude, latitude) LEFT JOIN times t ON t.text = c.cmplnt_fr_dt
WHERE year(t.day) IS DISTINCT FROM 1025
