WITH top AS (
    SELECT style_prim AS style, row_number() OVER (ORDER BY count(*) DESC, style_prim) AS place
    FROM placed_landmarks WHERE style_prim IS NOT NULL GROUP BY style_prim QUALIFY place <= 15
), shares AS (
    SELECT district, place, avg(if(style_prim = style, 1, 0)) AS share FROM placed_landmarks, top GROUP BY ALL
), listed AS (
    SELECT district, list(share ORDER BY place) AS s FROM shares GROUP BY ALL
)
SELECT cmplnt_num, district,
       s[1] AS pct_style_01, s[2] AS pct_style_02, s[3] AS pct_style_03,
       s[4] AS pct_style_04, s[5] AS pct_style_05, s[6] AS pct_style_06,
       s[7] AS pct_style_07, s[8] AS pct_style_08, s[9] AS pct_style_09,
       s[10] AS pct_style_10, s[11] AS pct_style_11, s[12] AS pct_style_12,
       s[13] AS pct_style_13, s[14] AS pct_style_14, s[15] AS pct_style_15
FROM placed_complaints SEMI JOIN district_pixels USING (district) LEFT JOIN listed USING (district)
