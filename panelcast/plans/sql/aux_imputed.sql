-- Gap-free auxiliary series with its three-week trailing mean.
-- needs: aux_edge_filled
SELECT county, week_start, aux_price,
       avg(aux_price) OVER (PARTITION BY county ORDER BY week_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS aux_smooth
FROM aux_edge_filled
