SELECT ts::DATE AS txn_date, currency, f[9] AS converted_currency, count(*) AS transfer_count,
       sum(converted_amount) / sum(amount) AS implied_rate,
       min(converted_amount / amount) AS min_rate, max(converted_amount / amount) AS max_rate
FROM records
WHERE ts IS NOT NULL AND amount > 0 AND converted_amount > 0 AND currency != '' AND f[9] NOT IN ('', currency)
GROUP BY ALL
