WITH dated AS (
    SELECT longitude, latitude, day, count(*) AS n FROM complaints LEFT JOIN times ON text = cmplnt_fr_dt GROUP BY ALL
), numbered AS (
    SELECT row_number() OVER () AS place, arrests.*, day FROM arrests LEFT JOIN times ON text = arrest_date
)
SELECT arrest_key, latitude, longitude, sum(n)::BIGINT AS complaints_at_spot,
       sum(if(a.day = c.day, n, 0))::BIGINT AS complaints_same_day
FROM numbered a JOIN dated c USING (longitude, latitude)
WHERE isfinite(longitude) AND isfinite(latitude)
GROUP BY place, arrest_key, latitude, longitude
