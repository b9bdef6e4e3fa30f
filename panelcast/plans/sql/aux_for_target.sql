-- Merged rows with the same-week smoothed auxiliary price.
-- needs: features
SELECT county, week_start, price, aux_smooth FROM features
