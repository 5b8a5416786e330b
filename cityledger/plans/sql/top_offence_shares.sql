WITH top AS (
    SELECT ofns_desc AS offence, row_number() OVER (ORDER BY count(*) DESC, ofns_desc)::INT AS offence_rank
    FROM placed_arrests WHERE ofns_desc IS NOT NULL GROUP BY ofns_desc QUALIFY offence_rank <= 15
)
SELECT district, arrest_year, arrest_month, offence_rank, offence AS ofns_desc,
       avg(if(a.ofns_desc = offence, 1, 0)) AS offence_share
FROM placed_arrests a, top
WHERE arrest_year IS NOT NULL
GROUP BY district, arrest_year, arrest_month, offence_rank, offence
