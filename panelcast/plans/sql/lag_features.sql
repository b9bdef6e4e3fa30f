-- Previous-row prices and their difference.
-- needs: features
SELECT county, week_start, price, lag_1, lag_2, trend FROM features
