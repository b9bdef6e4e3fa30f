-- Feature table of the merged panel.
-- needs: merged_panel, aux_imputed
SELECT county, week_start, price, aux_smooth, lag_1, lag_2, lag_1 - lag_2 AS trend, roll_mean_3,
       CASE WHEN price IS NULL OR lag_1 IS NULL THEN 'none'
            WHEN week_start <= DATE '2024-09-30' THEN 'train'
            WHEN week_start <= DATE '2025-12-31' THEN 'valid' ELSE 'none' END AS split,
       CASE WHEN year(week_start) >= 2024 THEN 2.0 ELSE 1.0 END AS weight
FROM (
  SELECT m.county, m.week_start, m.price, a.aux_smooth,
         lag(m.price, 1) OVER (PARTITION BY m.county ORDER BY m.week_start) AS lag_1,
         lag(m.price, 2) OVER (PARTITION BY m.county ORDER BY m.week_start) AS lag_2,
         avg(m.price) OVER (PARTITION BY m.county ORDER BY m.week_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll_mean_3
  FROM merged_panel m LEFT JOIN aux_imputed a ON a.county = m.county AND a.week_start = m.week_start)
