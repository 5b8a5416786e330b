SELECT *, f[7] AS currency,
       last_value(if(contains(line_text, 'BEGIN LAUNDERING ATTEMPT'), string_split(line_text, ' - ')[2], NULL) IGNORE NULLS)
           OVER (PARTITION BY file_name ORDER BY line_no) AS suspicious_type
FROM split_lines
WHERE NOT trimmed
QUALIFY is_record
