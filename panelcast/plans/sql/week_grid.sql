-- Every listed region x every Monday from 2021-01-04 to 2026-01-26.
-- needs:
SELECT t.county, CAST(g.d AS DATE) AS week_start,
       CAST(datediff('day', DATE '2021-01-04', CAST(g.d AS DATE)) / 7 AS INTEGER) AS week_index
FROM target_counties t CROSS JOIN generate_series(TIMESTAMP '2021-01-04', TIMESTAMP '2026-01-26', INTERVAL 7 DAY) g(d)
