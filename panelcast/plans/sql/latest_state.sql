-- Latest feature state of regions with at least two rows.
-- needs: history
SELECT county, n_rows, last AS lag_1, second AS lag_2, last - second AS trend, mean_last_3 AS roll_mean_3
FROM history WHERE n_rows >= 2
