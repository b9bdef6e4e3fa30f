-- Auxiliary weekly means on the grid.
-- needs: week_grid, aux_panel
SELECT g.county, g.week_start, a.price AS aux_price
FROM week_grid g LEFT JOIN aux_panel a ON a.county = g.county AND a.week_start = g.week_start
