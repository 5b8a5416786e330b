-- Every line, as it is and trimmed, with its fields, time and amounts.
WITH forms AS (
    SELECT file_name, line_no, false AS trimmed, line_text FROM pattern_lines
    UNION ALL
    SELECT file_name, line_no, true, regexp_replace(line_text, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') FROM pattern_lines
), split AS (
    SELECT *, string_split(line_text, ',') AS f,
           regexp_matches(line_text, '(BEGIN|END) LAUNDERING ATTEMPT') AS is_marker,
           regexp_matches(line_text, '^\d{4}/\d\d/\d\d \d\d:\d\d') AS starts_with_time
    FROM forms
), numbered AS (
    SELECT *, [if(regexp_full_match(text, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *'), try_cast(text AS DOUBLE), NULL)
               FOR text IN [f[6], f[8]]] AS amounts
    FROM split
)
SELECT * EXCLUDE (amounts), starts_with_time AND NOT is_marker AS is_record,
       if(isfinite(amounts[1]), amounts[1], NULL) AS amount, if(isfinite(amounts[2]), amounts[2], NULL) AS converted_amount,
       CASE WHEN regexp_full_match(f[1], '\d{4}/\d\d/\d\d \d\d:\d\d') AND f[1] NOT LIKE '0000%'
            THEN try_strptime(f[1], '%Y/%m/%d %H:%M') END AS ts,
       if(f[2] != '' AND f[3] != '', f[2] || ',' || f[3], NULL) AS sender,
       if(f[4] != '' AND f[5] != '', f[4] || ',' || f[5], NULL) AS receiver
FROM numbered
