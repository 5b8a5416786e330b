WITH months AS (
    SELECT city, date_trunc('month', ts) AS first_day, count(*) AS n
    FROM (SELECT 'NYC' AS city, arrest_date AS text FROM arrests UNION ALL SELECT 'Chicago', date_text FROM chicago_crimes)
    JOIN times USING (text)
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT m.city, year(m.first_day)::INT AS incident_year, month(m.first_day)::INT AS incident_month, m.n AS incident_count,
       coalesce(p.n, 0) AS previous_month_count, coalesce(y.n, 0) AS previous_year_count, m.n / y.n - 1 AS yearly_change
FROM months m
LEFT JOIN months p ON p.city = m.city AND p.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.city = m.city AND y.first_day = m.first_day - INTERVAL 1 YEAR
