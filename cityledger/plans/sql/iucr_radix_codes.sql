WITH codes AS (
    SELECT iucr, count(*) AS crime_count, regexp_extract(lower(iucr), '^[-+]?0*([0-9a-v]{1,14})$', 1) AS digits
    FROM chicago_crimes
    GROUP BY iucr
)
SELECT iucr,
       try_cast(if(iucr LIKE '-%', -1, 1) * list_sum([
           (strpos('0123456789abcdefghijklmnopqrstuv', digits[-place]) - 1)::HUGEINT << (5 * place - 5)::HUGEINT
           FOR place IN range(1, len(digits) + 1)]) AS BIGINT) AS iucr_number,
       crime_count
FROM codes
