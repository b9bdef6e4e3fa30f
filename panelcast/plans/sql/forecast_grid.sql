-- Forecast grid with submission IDs.
-- needs: grid_rows
SELECT county || '_Week_' || CAST(weekofyear(forecast_date) AS VARCHAR) AS ID, county, forecast_date, aux_present, aux_feature, lag_1, lag_2, trend, roll_mean_3 FROM grid_rows
