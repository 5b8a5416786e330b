-- States the result for the points that arrests have; other kinds of shape are tested by a round trip.
WITH points AS (
    SELECT *, regexp_extract(lon_lat, '^POINT\s*\(\s*([-+.\deE]+)\s+([-+.\deE]+)\s*\)\s*$', ['x', 'y']) AS xy FROM arrests
)
SELECT arrest_key, 'Point' AS geometry_type, try_cast(xy.x AS DOUBLE) AS x, try_cast(xy.y AS DOUBLE) AS y,
       arrest_date, ofns_desc, pd_desc
FROM points
WHERE isfinite(x) AND isfinite(y)
