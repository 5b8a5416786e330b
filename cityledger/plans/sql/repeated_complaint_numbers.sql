SELECT cmplnt_num, count(*) AS row_count, count(DISTINCT complaints) AS version_count
FROM complaints
GROUP BY cmplnt_num
HAVING count(*) > 1
