-- Mean of the latest six prices for regions with at least three rows.
-- needs: history
SELECT county, mean_last_6 AS recent_mean FROM history WHERE n_rows >= 3
