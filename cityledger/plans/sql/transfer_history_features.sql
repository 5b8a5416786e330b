WITH timed AS (
    SELECT file_name, line_no, ts, sender, receiver, nullif(currency, '') AS currency,
           if(amount > 0, amount, NULL) AS amount
    FROM transfers WHERE ts IS NOT NULL
)
SELECT t.file_name, t.line_no,
       count(*) FILTER (h.sender = t.sender) AS sender_sent, count(*) FILTER (h.receiver = t.sender) AS sender_received,
       count(*) FILTER (h.sender = t.receiver) AS receiver_sent,
       count(*) FILTER (h.receiver = t.receiver) AS receiver_received,
       count(DISTINCT h.receiver) FILTER (h.sender = t.sender) AS sender_fan_out,
       count(DISTINCT h.sender) FILTER (h.receiver = t.receiver) AS receiver_fan_in,
       t.amount / avg(h.amount) FILTER (h.sender = t.sender AND h.currency = t.currency) AS amount_ratio
FROM timed t LEFT JOIN timed h ON h.ts < t.ts AND h.ts >= t.ts - INTERVAL 24 HOURS
GROUP BY t.file_name, t.line_no, t.amount
