-- Previous and next observed (week, value) of every grid week.
-- needs: nn_fill
SELECT county, week_start, aux_price AS v,
  last_value(CASE WHEN aux_price IS NOT NULL THEN week_start END IGNORE NULLS)
    OVER (PARTITION BY county ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
  last_value(aux_price IGNORE NULLS)
    OVER (PARTITION BY county ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
  last_value(CASE WHEN aux_price IS NOT NULL THEN week_start END IGNORE NULLS)
    OVER (PARTITION BY county ORDER BY week_start DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t1,
  last_value(aux_price IGNORE NULLS)
    OVER (PARTITION BY county ORDER BY week_start DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v1
FROM nn_fill
