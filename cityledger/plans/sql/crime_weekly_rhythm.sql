SELECT isodow(ts)::INT AS weekday_num, dayname(ts) AS weekday_name,
       if(date_text LIKE '%M', hour(ts), NULL)::INT AS incident_hour,
       count(*) AS crime_count, avg(arrest::INT) AS arrest_rate
FROM chicago_crimes JOIN times ON text = date_text
WHERE ts IS NOT NULL
GROUP BY ALL
