-- Missing grid weeks per region; sparse above 30 percent.
-- needs: aux_dense
SELECT county, count(*) AS grid_weeks, count(*) FILTER (WHERE aux_price IS NULL) AS missing,
       count(*) FILTER (WHERE aux_price IS NULL) > count(*) * 0.3 AS sparse
FROM aux_dense GROUP BY county
