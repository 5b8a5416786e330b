WITH borders AS (
    SELECT *, unnest(range(floor(least(x1, x2) * 200)::BIGINT, floor(greatest(x1, x2) * 200)::BIGINT + 1)) AS strip
    FROM edges WHERE layer = 'nyc'
), meeting AS (
    SELECT a.id, b.id AS other
    FROM borders a JOIN borders b USING (strip)
    WHERE least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
      AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
      AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
      AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
    UNION
    SELECT e.id, c.id FROM borders e JOIN covering c ON c.layer = 'nyc' AND c.x = e.x1 AND c.y = e.y1
), neighbours AS (
    SELECT id::BIGINT AS district, other::BIGINT AS neighbour
    FROM (FROM meeting UNION SELECT other, id FROM meeting) WHERE id != other
), counts AS (
    SELECT district, crime_year, crime_month, count(*) AS total
    FROM placed_complaints WHERE crime_year IS NOT NULL GROUP BY ALL
), panel AS (
    SELECT district, crime_year, crime_month, coalesce(total, 0) AS total
    FROM (SELECT id::BIGINT AS district FROM shapes WHERE layer = 'nyc')
    CROSS JOIN (SELECT DISTINCT crime_year, crime_month FROM counts)
    LEFT JOIN counts USING (district, crime_year, crime_month)
), around AS (
    SELECT p.district, p.crime_year, p.crime_month, p.total AS total_crimes_dist,
           count(q.total)::INT AS neighbour_count, avg(q.total) AS neighbour_mean
    FROM panel p LEFT JOIN neighbours n USING (district)
    LEFT JOIN panel q ON (q.district, q.crime_year, q.crime_month) = (n.neighbour, p.crime_year, p.crime_month)
    GROUP BY ALL
), local AS (
    SELECT *, (total_crimes_dist - avg(total_crimes_dist) OVER month) * (neighbour_mean - avg(total_crimes_dist) OVER month)
              / nullif(var_pop(total_crimes_dist) OVER month, 0) AS local_moran
    FROM around WINDOW month AS (PARTITION BY crime_year, crime_month)
)
SELECT *, avg(local_moran) OVER (PARTITION BY crime_year, crime_month) AS global_moran FROM local
