WITH paused AS (
    SELECT f[2] AS from_id, f[3] AS from_account, ts,
           ts - lag(ts) OVER (PARTITION BY sender ORDER BY ts) > INTERVAL 60 MINUTES AS after_pause
    FROM records
    WHERE sender IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY from_id, from_account ORDER BY ts) AS burst FROM paused
)
SELECT from_id, from_account, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS transfer_count
FROM numbered
GROUP BY from_id, from_account, burst
HAVING count(*) >= 3
