WITH cells AS (
    SELECT 'complaints' AS table_name, * FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM complaints)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'arrests', * FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM arrests)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'chicago_crimes', * FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM chicago_crimes)
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       count(*) FILTER (cell.text IS NULL OR (cell.type = 'DOUBLE' AND cell.text LIKE '%nan')) AS null_count,
       count(*) FILTER (regexp_full_match(cell.text, '[\s\v\x{85}\pZ]*')) AS blank_count,
       null_count + blank_count AS missing_count, count(*) AS row_count
FROM cells
GROUP BY table_name, column_name
HAVING missing_count > 0
