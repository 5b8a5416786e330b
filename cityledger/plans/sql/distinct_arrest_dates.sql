SELECT row_number() OVER (ORDER BY day NULLS LAST, arrest_date NULLS LAST) AS sort_position,
       arrest_date, day AS arrest_day, year(day)::INT AS arrest_year
FROM (SELECT DISTINCT arrest_date FROM arrests) LEFT JOIN times ON text = arrest_date
