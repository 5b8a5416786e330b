-- Every date text of the incident tables: as a plain MM/dd/yyyy day, and as mixed date text.
WITH texts AS (
    SELECT unnest([cmplnt_fr_dt, rpt_dt]) AS text FROM complaints
    UNION SELECT arrest_date FROM arrests
    UNION SELECT unnest([date_text, updated_on]) FROM chicago_crimes
)
SELECT text,
       CASE WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN try_strptime(text, '%m/%d/%Y')::DATE END AS day,
       CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}( (0?[1-9]|1[0-2]):\d\d:\d\d [AP]M)?')
            THEN try_strptime(text, ['%m/%d/%Y %I:%M:%S %p', '%m/%d/%Y']) END AS ts
FROM texts
WHERE text NOT LIKE '%/0000%'
