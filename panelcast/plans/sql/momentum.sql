-- Latest price minus the third-latest; 0 with fewer than three rows.
-- needs: history
SELECT county, n_rows, CASE WHEN n_rows >= 3 THEN last - third ELSE 0.0 END AS momentum FROM history
