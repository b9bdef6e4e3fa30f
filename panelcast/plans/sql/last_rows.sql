-- Latest three rows per region.
-- needs: merged_panel
SELECT county, week_start, price, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY county ORDER BY week_start DESC) AS rk FROM merged_panel)
WHERE rk <= 3
