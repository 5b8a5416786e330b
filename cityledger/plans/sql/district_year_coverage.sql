SELECT district, crime_year, count(DISTINCT crime_month)::INT AS num_distinct_months,
       list_sort(list(DISTINCT crime_month)) AS months_list
FROM placed_complaints
GROUP BY ALL
HAVING count(DISTINCT crime_month) > 4
