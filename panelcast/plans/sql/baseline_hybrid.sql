-- Hybrid forecast with the three-row mean standing in for the model.
-- needs: grid_rows, momentum, baseline_bias
SELECT county || '_Week_' || CAST(weekofyear(forecast_date) AS VARCHAR) AS ID, county, forecast_date, round_even((f) * 100.0, 0) / 100.0 AS Target_RMSE, round_even((f) * 100.0, 0) / 100.0 AS Target_MAE FROM (
  SELECT g.county, g.forecast_date,
         CASE WHEN g.n_rows < 2 THEN 40.0 ELSE CASE WHEN (g.roll_mean_3 * 0.6 + (g.lag_1 + m.momentum * 0.3) * 0.4 + coalesce(b.bias, 0.0) * 0.7) IS NOT NULL AND (g.lag_1) IS NOT NULL THEN least(greatest(g.roll_mean_3 * 0.6 + (g.lag_1 + m.momentum * 0.3) * 0.4 + coalesce(b.bias, 0.0) * 0.7, (g.lag_1) * 0.9), (g.lag_1) * 1.1) END END AS f
  FROM grid_rows g LEFT JOIN momentum m ON m.county = g.county LEFT JOIN baseline_bias b ON b.county = g.county)
