SELECT district, crime_year, crime_month,
       avg(if(vic_race = 'WHITE', 1, 0)) AS mean_white,
       avg(if(vic_race = 'BLACK', 1, 0)) AS mean_black,
       avg(if(vic_race = 'BLACK HISPANIC', 1, 0)) AS mean_black_hispanic,
       avg(if(vic_race = 'WHITE HISPANIC', 1, 0)) AS mean_hispanic,
       avg(if(vic_race = 'AMERICAN INDIAN/ALASKAN NATIVE', 1, 0)) AS mean_amer_indian,
       avg(if(vic_race = 'ASIAN / PACIFIC ISLANDER', 1, 0)) AS mean_asian,
       avg(if(susp_sex = 'M', 1, 0)) AS mean_m,
       avg(if(susp_sex = 'F', 1, 0)) AS mean_f,
       avg(if(susp_sex = 'U', 1, 0)) AS mean_u,
       avg(if(susp_age_group = '<18', 1, 0)) AS pct_age_under_18,
       avg(if(susp_age_group = '18-24', 1, 0)) / 7 AS pct_age_18_24,
       avg(if(susp_age_group = '25-44', 1, 0)) / 20 AS pct_age_25_44,
       avg(if(susp_age_group = '45-64', 1, 0)) AS pct_age_45_64,
       avg(if(susp_age_group = '65+', 1, 0)) AS pct_age_65_plus
FROM placed_complaints
WHERE crime_year IS NOT NULL
GROUP BY ALL
