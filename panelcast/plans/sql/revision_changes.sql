-- Region-weeks won by a delivery with the base price they replaced.
-- needs: merged_panel, target_panel
SELECT m.county, m.week_start, (b.county IS NOT NULL) AS in_base, b.price AS base_price, m.price AS final_price, m.source,
       NOT (b.county IS NOT NULL AND b.price IS NOT DISTINCT FROM m.price) AS changed
FROM merged_panel m LEFT JOIN target_panel b ON b.county = m.county AND b.week_start = m.week_start
WHERE m.source <> 0
