-- Indicator position of each merged-panel region in ascending name order.
-- needs: merged_panel
SELECT county, CAST(row_number() OVER (ORDER BY county) - 1 AS INTEGER) AS position,
       CAST(count(*) OVER () AS INTEGER) AS n_counties
FROM (SELECT DISTINCT county FROM merged_panel)
