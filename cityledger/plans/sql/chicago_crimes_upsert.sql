SELECT id, updated_on, updated_ts, date_text, primary_type, description, arrest, domestic, latitude, longitude
FROM latest_crimes
