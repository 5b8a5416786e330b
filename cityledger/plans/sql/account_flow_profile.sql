WITH sent AS (
    SELECT sender AS account, count(*) AS transfers, count(DISTINCT receiver) AS others FROM transfers GROUP BY ALL
), received AS (
    SELECT receiver AS account, count(*) AS transfers, count(DISTINCT sender) AS others FROM transfers GROUP BY ALL
)
SELECT account, coalesce(s.transfers, 0) AS sent_count, coalesce(r.transfers, 0) AS received_count,
       coalesce(s.others, 0) AS receiver_count, coalesce(r.others, 0) AS sender_count
FROM sent s FULL JOIN received r USING (account)
