-- Median own / neighbour price over weeks both observe (neighbour price not 0); 1.0 below 11 pairs.
-- needs: aux_dense, nearest
SELECT n.county, n.neighbor, CAST(coalesce(s.pairs, 0) AS BIGINT) AS pairs,
       CASE WHEN coalesce(s.pairs, 0) >= 11 THEN s.m ELSE 1.0 END AS ratio
FROM nearest n LEFT JOIN (
  SELECT n.county, count(*) AS pairs, median(o.aux_price / x.aux_price) AS m
  FROM nearest n
  JOIN aux_dense o ON o.county = n.county
  JOIN aux_dense x ON x.county = n.neighbor AND x.week_start = o.week_start
  WHERE o.aux_price IS NOT NULL AND x.aux_price IS NOT NULL AND x.aux_price <> 0
  GROUP BY n.county) s ON s.county = n.county
