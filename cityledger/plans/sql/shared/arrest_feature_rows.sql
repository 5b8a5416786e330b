WITH kept AS (
    SELECT * FROM placed_arrests SEMI JOIN district_pixels USING (district)
), top AS (
    SELECT ofns_desc AS offence, row_number() OVER (ORDER BY count(*) DESC, ofns_desc) AS place
    FROM kept WHERE ofns_desc IS NOT NULL GROUP BY ofns_desc QUALIFY place <= 15
), shares AS (
    SELECT district, arrest_month, place, avg(if(ofns_desc = offence, 1, 0)) AS share FROM kept, top GROUP BY ALL
), listed AS (
    SELECT district, arrest_month, list(share ORDER BY place) AS s FROM shares GROUP BY ALL
)
SELECT arrest_key, district, arrest_year, arrest_month, arrest_day, c.* EXCLUDE (district),
       avg(if(perp_sex = 'M', 1, 0)) OVER own AS mean_m,
       avg(if(perp_sex = 'F', 1, 0)) OVER own AS mean_f,
       avg(if(age_group = '<18', 1, 0)) OVER own AS pct_age_under_18,
       avg(if(age_group = '18-24', 1, 0)) OVER own / 7 AS pct_age_18_24,
       avg(if(age_group = '25-44', 1, 0)) OVER own / 20 AS pct_age_25_44,
       avg(if(age_group = '45-64', 1, 0)) OVER own AS pct_age_45_64,
       avg(if(age_group = '65+', 1, 0)) OVER own AS pct_age_65_plus,
       (count(DISTINCT age_group) OVER own)::INT AS num_age_groups_present,
       nullif(count(arrest_year) OVER (PARTITION BY district, arrest_year, arrest_month), 0) AS total_quantity_crime_in_dist,
       s[1] AS pct_top_01, s[2] AS pct_top_02, s[3] AS pct_top_03,
       s[4] AS pct_top_04, s[5] AS pct_top_05, s[6] AS pct_top_06,
       s[7] AS pct_top_07, s[8] AS pct_top_08, s[9] AS pct_top_09,
       s[10] AS pct_top_10, s[11] AS pct_top_11, s[12] AS pct_top_12,
       s[13] AS pct_top_13, s[14] AS pct_top_14, s[15] AS pct_top_15
FROM kept JOIN colour_measures c USING (district) LEFT JOIN listed USING (district, arrest_month)
WINDOW own AS (PARTITION BY district)
