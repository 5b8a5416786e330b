SELECT dimension, group_value, count(*) AS transaction_count, sum(amount) AS total_amount
FROM (SELECT amount, unnest(['currency', 'transaction_type', 'flag', 'from_id']) AS dimension,
             unnest([f[7], f[10], f[11], f[2]]) AS group_value
      FROM records)
GROUP BY ALL
