-- last + 0.3 momentum within 10 percent of last; 40.0 below two rows.
-- needs: history
SELECT county || '_Week_' || CAST(weekofyear(forecast_date) AS VARCHAR) AS ID, county, forecast_date, round_even((f) * 100.0, 0) / 100.0 AS Target_RMSE, round_even((f) * 100.0, 0) / 100.0 AS Target_MAE FROM (
  SELECT t.county, d.forecast_date,
         CASE WHEN coalesce(h.n_rows, 0) < 2 THEN 40.0
              ELSE CASE WHEN (h.last + (CASE WHEN h.n_rows >= 3 THEN h.last - h.third ELSE 0.0 END) * 0.3) IS NOT NULL AND (h.last) IS NOT NULL THEN least(greatest(h.last + (CASE WHEN h.n_rows >= 3 THEN h.last - h.third ELSE 0.0 END) * 0.3, (h.last) * 0.9), (h.last) * 1.1) END END AS f
  FROM target_counties t CROSS JOIN forecast_dates d LEFT JOIN history h ON h.county = t.county)
