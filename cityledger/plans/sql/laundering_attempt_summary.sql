SELECT file_name, begin_line_no, attempt_type, bool_or(closes) AS closed, count(*) FILTER (is_record) AS transfer_count,
       count(DISTINCT sender) FILTER (is_record) AS sender_count, count(DISTINCT receiver) FILTER (is_record) AS receiver_count,
       min(ts) FILTER (is_record) AS first_ts, max(ts) FILTER (is_record) AS last_ts
FROM block_lines
GROUP BY ALL
