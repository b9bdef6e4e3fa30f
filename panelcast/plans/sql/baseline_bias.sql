-- Median validation residual of the three-row mean per listed region.
-- needs: features
SELECT t.county, CAST(coalesce(s.n, 0) AS BIGINT) AS valid_rows, coalesce(s.b, 0.0) AS bias
FROM target_counties t LEFT JOIN (
  SELECT county, count(*) AS n, median(price - roll_mean_3) AS b FROM features WHERE split = 'valid' GROUP BY county) s
ON s.county = t.county
