WITH delays AS (
    SELECT district, (reported.day - began.day)::INT AS days
    FROM placed_complaints
    JOIN times began ON began.text = cmplnt_fr_dt
    JOIN times reported ON reported.text = rpt_dt
)
SELECT district, count(*) AS complaint_count, avg(days) AS mean_days, quantile_disc(days, 0.5) AS q50_days,
       quantile_disc(days, 0.9) AS q90_days, quantile_disc(days, 0.99) AS q99_days, max(days) AS longest_days
FROM delays
WHERE days >= 0
GROUP BY district
