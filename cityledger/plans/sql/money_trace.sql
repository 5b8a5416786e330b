WITH RECURSIVE seeds AS (
    SELECT receiver AS account, ts FROM transfers WHERE f[11] = '1' AND amount > 10000 AND ts IS NOT NULL
), arrivals AS (
    SELECT * FROM seeds
    UNION
    SELECT t.receiver, t.ts FROM arrivals a JOIN transfers t ON t.sender = a.account AND t.ts >= a.ts
)
SELECT account, min(ts) AS reached_at, account IN (SELECT account FROM seeds) AS direct FROM arrivals GROUP BY account
