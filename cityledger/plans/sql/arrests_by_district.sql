SELECT arrest_key, district, arrest_date, ofns_desc, latitude, longitude FROM placed_arrests
