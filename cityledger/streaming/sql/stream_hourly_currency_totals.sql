SELECT date_trunc('hour', ts) AS hour_start, currency, count(*) AS transaction_count, sum(amount) AS total_amount,
       count(*) FILTER (amount > 10000) AS large_count
FROM records
WHERE ts IS NOT NULL
GROUP BY ALL
