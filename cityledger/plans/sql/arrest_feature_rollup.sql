SELECT district, arrest_month, count(*) AS total_quantity_crime_in_dist,
       avg(COLUMNS('^[rgb]_.*|^dark_pixel_ratio')) AS 'avg_\0', avg(brightness_avg) AS avg_brightness,
       avg(COLUMNS('^arrest_day|^mean_.*|^pct_.*')) AS 'avg_\0'
FROM arrest_feature_rows
GROUP BY district, arrest_month
