-- Trailing mean of the gap-filled auxiliary series.
-- needs: aux_imputed
SELECT county, week_start, aux_smooth FROM aux_imputed
