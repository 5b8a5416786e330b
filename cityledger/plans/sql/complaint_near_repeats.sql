WITH used AS (
    SELECT row_number() OVER () AS number, cmplnt_num, ofns_desc, day,
           round(longitude * 1e6)::BIGINT AS x, round(latitude * 1e6)::BIGINT AS y
    FROM complaints JOIN times ON text = cmplnt_fr_dt
    WHERE isfinite(longitude + latitude) AND abs(longitude) <= 180 AND abs(latitude) <= 90
      AND ofns_desc IS NOT NULL AND year(day) != 1025
)
SELECT a.cmplnt_num, a.ofns_desc, a.day AS began_on,
       count(*) FILTER (b.day < a.day) AS earlier_count, count(*) FILTER (b.day > a.day) AS later_count,
       count(*) FILTER (b.day < a.day AND a.x = b.x AND a.y = b.y) AS same_spot_count,
       (a.day - max(b.day) FILTER (b.day < a.day))::INT AS days_since_last
FROM used a LEFT JOIN (
    SELECT one.number, other.day, other.x, other.y FROM used one JOIN used other USING (ofns_desc)
    WHERE abs(one.day - other.day) BETWEEN 1 AND 14
      AND (one.x - other.x) * (one.x - other.x) + (one.y - other.y) * (one.y - other.y) <= 2000 * 2000
) b USING (number)
GROUP BY a.number, a.cmplnt_num, a.ofns_desc, a.day
