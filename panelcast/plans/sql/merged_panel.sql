-- Highest priority per region and week wins, even with a null price; the base is priority 0.
-- needs: target_panel, delivery_means
SELECT county, week_start, price, source FROM (
  SELECT *, row_number() OVER (PARTITION BY county, week_start ORDER BY source DESC) AS rk FROM (
    SELECT county, week_start, price, 0 AS source FROM target_panel
    UNION ALL
    SELECT county, week_start, price, delivery AS source FROM delivery_means))
WHERE rk = 1
