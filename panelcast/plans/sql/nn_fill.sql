-- Sparse regions borrow the neighbour's observed price x ratio.
-- needs: aux_dense, aux_coverage, nn_ratio
SELECT d.county, d.week_start,
       coalesce(d.aux_price, CASE WHEN r.neighbor IS NOT NULL THEN x.aux_price * r.ratio END) AS aux_price,
       (d.aux_price IS NULL AND r.neighbor IS NOT NULL AND x.aux_price IS NOT NULL) AS filled
FROM aux_dense d
LEFT JOIN (SELECT r.* FROM nn_ratio r JOIN aux_coverage c ON c.county = r.county WHERE c.sparse) r
       ON r.county = d.county
LEFT JOIN aux_dense x ON x.county = r.neighbor AND x.week_start = d.week_start
