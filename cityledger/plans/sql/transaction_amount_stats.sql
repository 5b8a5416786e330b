SELECT dimension, group_value, count(amount) AS amount_count, sum(amount) AS total_amount,
       avg(amount) AS average_amount, max(amount) AS max_amount
FROM (SELECT amount, unnest(['currency', 'suspicious_type']) AS dimension, unnest([currency, suspicious_type]) AS group_value
      FROM records)
GROUP BY ALL
