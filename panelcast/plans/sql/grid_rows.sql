-- Every listed region x forecast date with latest state and the aux value of exactly that week.
-- needs: latest_state, aux_imputed
SELECT t.county, t.list_order, d.forecast_date,
       CAST(coalesce(s.n_rows, 0) AS BIGINT) AS n_rows,
       (a.county IS NOT NULL) AS aux_present,
       CASE WHEN a.county IS NOT NULL THEN a.aux_smooth ELSE s.lag_1 END AS aux_feature,
       s.lag_1, s.lag_2, s.trend, s.roll_mean_3
FROM target_counties t CROSS JOIN forecast_dates d
LEFT JOIN latest_state s ON s.county = t.county
LEFT JOIN aux_imputed a ON a.county = t.county AND a.week_start = d.forecast_date
