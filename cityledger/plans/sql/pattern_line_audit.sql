SELECT file_name,
       CASE WHEN is_marker THEN 'marker'
            WHEN regexp_full_match(line_text, '[\s\v\x{85}\pZ]*') THEN 'blank'
            WHEN NOT starts_with_time THEN 'not_record'
            WHEN len(f) != 11 THEN 'field_count'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN amount IS NULL OR converted_amount IS NULL THEN 'bad_amount'
            ELSE 'valid' END AS verdict,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM split_lines
WHERE NOT trimmed
GROUP BY ALL
