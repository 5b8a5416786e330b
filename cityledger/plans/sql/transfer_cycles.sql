WITH links AS (SELECT DISTINCT sender, receiver FROM transfers WHERE sender != receiver)
SELECT a.sender AS account_1, b.sender AS account_2, NULL::VARCHAR AS account_3, 2 AS cycle_length
FROM links a JOIN links b ON b.sender = a.receiver AND b.receiver = a.sender
WHERE a.sender < b.sender
UNION ALL
SELECT a.sender, b.sender, c.sender, 3
FROM links a JOIN links b ON b.sender = a.receiver JOIN links c ON c.sender = b.receiver AND c.receiver = a.sender
WHERE a.sender < b.sender AND a.sender < c.sender
