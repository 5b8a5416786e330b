SELECT row_number() OVER (ORDER BY day DESC NULLS LAST, arrest_key)::INT AS preview_position,
       arrest_key, day AS arrest_day, ofns_desc
FROM arrests LEFT JOIN times ON text = arrest_date
QUALIFY preview_position <= 5
