-- One-week-ahead replay of the naive forecast from every week, scored per region and overall.
-- needs: merged_panel
SELECT county, count(*) AS n, avg(abs(forecast - actual)) AS naive_mae,
       avg(abs(forecast - actual)) * 0.5 + sqrt(avg((forecast - actual) * (forecast - actual))) * 0.5 AS naive_score,
       avg(abs(last - actual)) AS last_price_mae
FROM (
  SELECT county, price AS last, actual,
         CASE WHEN n < 2 THEN 40.0
              ELSE CASE WHEN (price + (CASE WHEN n >= 3 THEN price - third ELSE 0.0 END) * 0.3) IS NOT NULL AND price IS NOT NULL
                        THEN least(greatest(price + (CASE WHEN n >= 3 THEN price - third ELSE 0.0 END) * 0.3, price * 0.9), price * 1.1) END
         END AS forecast
  FROM (
    SELECT county, week_start, price,
           row_number() OVER (PARTITION BY county ORDER BY week_start) AS n,
           lag(price, 2) OVER (PARTITION BY county ORDER BY week_start) AS third,
           CASE WHEN lead(week_start) OVER (PARTITION BY county ORDER BY week_start) = week_start + INTERVAL 7 DAY
                THEN lead(price) OVER (PARTITION BY county ORDER BY week_start) END AS actual
    FROM merged_panel)
  WHERE actual IS NOT NULL)
GROUP BY GROUPING SETS ((county), ())
