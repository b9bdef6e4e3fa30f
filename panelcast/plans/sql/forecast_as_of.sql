-- Naive forecast from history up to 2025-06-30 against the prices later observed.
-- needs: history_as_of, merged_panel
SELECT f.county, f.forecast_date, f.forecast, m.price AS actual, abs(f.forecast - m.price) AS abs_error FROM (
  SELECT t.county, d.forecast_date,
         CASE WHEN coalesce(h.n_rows, 0) < 2 THEN 40.0
              ELSE CASE WHEN (h.last + (CASE WHEN h.n_rows >= 3 THEN h.last - h.third ELSE 0.0 END) * 0.3) IS NOT NULL AND (h.last) IS NOT NULL THEN least(greatest(h.last + (CASE WHEN h.n_rows >= 3 THEN h.last - h.third ELSE 0.0 END) * 0.3, (h.last) * 0.9), (h.last) * 1.1) END END AS forecast
  FROM target_counties t
  CROSS JOIN (VALUES (DATE '2025-07-07'), (DATE '2025-07-14')) d(forecast_date)
  LEFT JOIN history_as_of h ON h.county = t.county) f
LEFT JOIN merged_panel m ON m.county = f.county AND m.week_start = f.forecast_date
