WITH kept AS (
    SELECT * FROM placed_complaints SEMI JOIN district_pixels USING (district)
), top AS (
    SELECT ofns_desc AS offence, row_number() OVER (ORDER BY count(*) DESC, ofns_desc) AS place
    FROM kept WHERE ofns_desc IS NOT NULL GROUP BY ofns_desc QUALIFY place <= 15
), shares AS (
    SELECT district, crime_year, crime_month, place, avg(if(ofns_desc = offence, 1, 0)) AS share FROM kept, top GROUP BY ALL
), listed AS (
    SELECT district, crime_year, crime_month, list(share ORDER BY place) AS s FROM shares GROUP BY ALL
)
SELECT cmplnt_num, district, crime_year, crime_month, crime_day, c.* EXCLUDE (district),
       nullif(count(crime_year) OVER (PARTITION BY district, crime_year, crime_month), 0) AS total_crimes_dist,
       d.* EXCLUDE (district, crime_year, crime_month), o.* EXCLUDE (district, crime_year, crime_month),
       s[1] AS pct_top_01, s[2] AS pct_top_02, s[3] AS pct_top_03,
       s[4] AS pct_top_04, s[5] AS pct_top_05, s[6] AS pct_top_06,
       s[7] AS pct_top_07, s[8] AS pct_top_08, s[9] AS pct_top_09,
       s[10] AS pct_top_10, s[11] AS pct_top_11, s[12] AS pct_top_12,
       s[13] AS pct_top_13, s[14] AS pct_top_14, s[15] AS pct_top_15
FROM kept
JOIN colour_measures c USING (district)
LEFT JOIN demographic_shares d USING (district, crime_year, crime_month)
LEFT JOIN class_shares o USING (district, crime_year, crime_month)
LEFT JOIN listed USING (district, crime_year, crime_month)
