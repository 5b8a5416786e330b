WITH counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM incidents) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name,
       CASE WHEN column_name IN ('id', 'date_text', 'district', 'description', 'x_coordinate', 'y_coordinate',
                                 'latitude', 'longitude') THEN 'both'
            WHEN column_name IN ('race', 'age', 'sex', 'pd_cd', 'pd_desc', 'ky_cd', 'law_code', 'law_cat_cd', 'arrest_boro',
                                 'arrest_precinct', 'jurisdiction_code', 'lon_lat') THEN 'nyc'
            ELSE 'chicago' END AS present_in,
       null_count, (SELECT count(*) FROM incidents) AS row_count, (sum(null_count) OVER ())::BIGINT AS total_nulls
FROM counts
