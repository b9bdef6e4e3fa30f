-- Mean of the three previous prices.
-- needs: features
SELECT county, week_start, roll_mean_3 FROM features
