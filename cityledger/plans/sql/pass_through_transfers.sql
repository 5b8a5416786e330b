SELECT i.file_name, i.line_no, i.receiver AS account, o.file_name AS next_file_name, o.line_no AS next_line_no,
       date_diff('minute', i.ts, o.ts)::INT AS gap_minutes
FROM transfers i JOIN transfers o ON o.sender = i.receiver AND o.ts > i.ts AND o.ts <= i.ts + INTERVAL 24 HOURS
WHERE i.sender != i.receiver AND o.sender != o.receiver
QUALIFY row_number() OVER (PARTITION BY i.file_name, i.line_no ORDER BY o.ts, o.file_name, o.line_no) = 1
