WITH found AS (SELECT longitude, latitude, list(DISTINCT dist_num) AS numbers FROM placed_crimes GROUP BY ALL)
SELECT district,
       CASE WHEN NOT coalesce(isfinite(longitude) AND isfinite(latitude), false) THEN 'no_location'
            WHEN numbers IS NULL THEN 'outside'
            WHEN list_contains(numbers, district) THEN 'match'
            ELSE 'mismatch' END AS status,
       count(*) AS crime_count
FROM chicago_crimes LEFT JOIN found USING (longitude, latitude)
GROUP BY ALL
