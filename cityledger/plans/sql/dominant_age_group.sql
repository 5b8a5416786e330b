SELECT district, age_group AS dominant_age_group_in_district, count(*) AS arrest_count,
       (count(age_group) OVER (PARTITION BY district))::INT AS num_age_groups_present
FROM placed_arrests
GROUP BY district, age_group
QUALIFY row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, age_group NULLS LAST) = 1
