UNPIVOT (
    SELECT count(DISTINCT COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude)
          FROM chicago_crimes)
) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count
