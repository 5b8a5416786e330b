SELECT a.*, p.district, year(t.day)::INT AS arrest_year, month(t.day)::INT AS arrest_month, day(t.day)::INT AS arrest_day
FROM arrests a JOIN nyc_points p USING (longitude, latitude) LEFT JOIN times t ON t.text = a.arrest_date
