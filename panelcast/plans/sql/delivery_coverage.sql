-- Per delivery: rows, used rows, regions, region-weeks, null weekly prices, week range.
-- needs: clean_revisions, delivery_means
SELECT r.delivery, r.delivered_at, r.rows,
       CAST(coalesce(u.used_rows, 0) AS BIGINT) AS used_rows, CAST(coalesce(u.counties, 0) AS BIGINT) AS counties,
       CAST(coalesce(p.pairs, 0) AS BIGINT) AS pairs, CAST(coalesce(p.null_pairs, 0) AS BIGINT) AS null_pairs,
       u.first_week, u.last_week
FROM (SELECT delivery, max(delivered_at) AS delivered_at, count(*) AS rows FROM price_revisions GROUP BY delivery) r
LEFT JOIN (SELECT delivery, count(*) AS used_rows, count(DISTINCT county) AS counties,
                  min(week_start) AS first_week, max(week_start) AS last_week FROM clean_revisions GROUP BY delivery) u
       ON u.delivery = r.delivery
LEFT JOIN (SELECT delivery, count(*) AS pairs, count(*) FILTER (WHERE price IS NULL) AS null_pairs
           FROM delivery_means GROUP BY delivery) p ON p.delivery = r.delivery
