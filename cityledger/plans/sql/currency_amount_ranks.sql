SELECT file_name, line_no, currency, amount,
       row_number() OVER (PARTITION BY currency ORDER BY amount NULLS FIRST, file_name, line_no) AS row_num,
       rank() OVER rising AS amount_rank, dense_rank() OVER rising AS amount_dense_rank
FROM records
WINDOW rising AS (PARTITION BY currency ORDER BY amount NULLS FIRST)
