-- Competition metric of lag_1 and roll_mean_3 on validation rows, per region and overall.
-- needs: features
SELECT predictor, county, count(e) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       avg(abs(e)) * 0.5 + sqrt(avg(e * e)) * 0.5 AS score
FROM (
  SELECT county, 'lag_1' AS predictor, price - lag_1 AS e FROM features WHERE split = 'valid'
  UNION ALL
  SELECT county, 'roll_mean_3' AS predictor, price - roll_mean_3 AS e FROM features WHERE split = 'valid')
WHERE e IS NOT NULL
GROUP BY GROUPING SETS ((predictor, county), (predictor))
