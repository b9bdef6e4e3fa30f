-- Profile of each listed region.
-- needs: merged_panel, history, features, aux_coverage, nearest
SELECT t.county, CAST(coalesce(h.n_rows, 0) AS BIGINT) AS rows, CAST(coalesce(s.null_prices, 0) AS BIGINT) AS null_prices,
       s.first_week, s.last_week, h.last AS last_price,
       CAST(coalesce(f.train_rows, 0) AS BIGINT) AS train_rows, CAST(coalesce(f.valid_rows, 0) AS BIGINT) AS valid_rows,
       c.missing AS aux_missing, c.sparse, n.neighbor, coalesce(h.n_rows, 0) < 2 AS fallback
FROM target_counties t
LEFT JOIN history h ON h.county = t.county
LEFT JOIN (SELECT county, count(*) FILTER (WHERE price IS NULL) AS null_prices, min(week_start) AS first_week,
                  max(week_start) AS last_week FROM merged_panel GROUP BY county) s ON s.county = t.county
LEFT JOIN (SELECT county, count(*) FILTER (WHERE split = 'train') AS train_rows,
                  count(*) FILTER (WHERE split = 'valid') AS valid_rows FROM features GROUP BY county) f ON f.county = t.county
LEFT JOIN aux_coverage c ON c.county = t.county
LEFT JOIN nearest n ON n.county = t.county
