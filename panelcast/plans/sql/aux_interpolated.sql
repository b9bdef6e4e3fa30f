-- Interior gaps interpolated linearly in days; edges stay null.
-- needs: aux_edges
SELECT county, week_start, coalesce(v, CASE WHEN datediff('day', t0, t1) > 0 THEN v0 + (v1 - v0) * CAST(datediff('day', t0, week_start) AS DOUBLE) / CAST(datediff('day', t0, t1) AS DOUBLE) END) AS aux_price FROM aux_edges
