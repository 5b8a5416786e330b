-- The trimmed lines from a header up to and including the END line that closes it.
WITH marked AS (
    SELECT *, line_text LIKE 'BEGIN LAUNDERING ATTEMPT -%' AS opens, line_text LIKE 'END LAUNDERING ATTEMPT%' AS closes,
           max(if(line_text LIKE 'BEGIN LAUNDERING ATTEMPT -%', line_no, NULL))
               OVER (PARTITION BY file_name ORDER BY line_no) AS begin_line_no
    FROM split_lines
    WHERE trimmed
)
SELECT *, regexp_replace(first_value(line_text) OVER block, '^BEGIN LAUNDERING ATTEMPT -[\s\v\x{85}\pZ]*', '') AS attempt_type
FROM marked
WHERE begin_line_no IS NOT NULL
WINDOW block AS (PARTITION BY file_name, begin_line_no ORDER BY line_no)
QUALIFY sum(closes::INT) OVER block - closes::INT = 0
