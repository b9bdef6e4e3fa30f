-- Listed regions with fewer than two merged rows.
-- needs: history
SELECT t.county, CAST(coalesce(h.n_rows, 0) AS BIGINT) AS n_rows, 40.0 AS forecast
FROM target_counties t LEFT JOIN history h ON h.county = t.county WHERE coalesce(h.n_rows, 0) < 2
