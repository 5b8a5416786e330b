SELECT district,
       avg(r) AS r_avg, stddev_samp(r) AS r_stddev, quantile_disc(r, 0.5) AS r_median,
       quantile_disc(r, 0.25) AS r_q25, quantile_disc(r, 0.75) AS r_q75,
       avg(g) AS g_avg, stddev_samp(g) AS g_stddev, quantile_disc(g, 0.5) AS g_median,
       quantile_disc(g, 0.25) AS g_q25, quantile_disc(g, 0.75) AS g_q75,
       avg(b) AS b_avg, stddev_samp(b) AS b_stddev, quantile_disc(b, 0.5) AS b_median,
       quantile_disc(b, 0.25) AS b_q25, quantile_disc(b, 0.75) AS b_q75,
       avg((r + g + b) / 3) AS brightness_avg, avg(if((r + g + b) / 3 < 50, 1, 0)) AS dark_pixel_ratio
FROM district_pixels
GROUP BY district
