SELECT file_name, line_no, currency, suspicious_type, amount,
       rank() OVER (PARTITION BY currency ORDER BY amount DESC NULLS LAST) AS amount_rank,
       max(amount) OVER (PARTITION BY suspicious_type) AS max_amount_in_type,
       CASE WHEN amount >= 10000 THEN 'Large' WHEN amount >= 1000 THEN 'Medium' WHEN amount < 1000 THEN 'Small' END AS amount_category,
       amount > 10000 AS is_large, coalesce(amount / 5, 0) AS tax, ts, ts::DATE AS txn_date,
       strftime(ts, '%H:%M:%S') AS txn_time, year(ts)::INT AS txn_year, month(ts)::INT AS txn_month, day(ts)::INT AS txn_day
FROM records
