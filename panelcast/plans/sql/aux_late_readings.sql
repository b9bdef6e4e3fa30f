-- Region-weeks whose auxiliary mean includes readings reported after the week closed.
-- needs:
SELECT county, week_start, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       CASE WHEN count(price_dec) = count(price) THEN CAST(avg(price_dec) AS DOUBLE) ELSE avg(price) END AS price,
       CASE WHEN count(price_dec) FILTER (WHERE NOT late) = count(price) FILTER (WHERE NOT late)
            THEN CAST(avg(price_dec) FILTER (WHERE NOT late) AS DOUBLE)
            ELSE avg(price) FILTER (WHERE NOT late) END AS on_time_price,
       (CASE WHEN count(price_dec) = count(price) THEN CAST(avg(price_dec) AS DOUBLE) ELSE avg(price) END)
       - (CASE WHEN count(price_dec) FILTER (WHERE NOT late) = count(price) FILTER (WHERE NOT late)
               THEN CAST(avg(price_dec) FILTER (WHERE NOT late) AS DOUBLE)
               ELSE avg(price) FILTER (WHERE NOT late) END) AS shift
FROM (
  SELECT f.k AS county,
         CAST(date_trunc('week', CAST(f.obs_date AS DATE)) AS DATE) AS week_start,
         f.reported_at >= CAST(date_trunc('week', CAST(f.obs_date AS DATE)) AS DATE) + INTERVAL 7 DAY AS late,
         CASE WHEN regexp_full_match(f.p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f.p AS DOUBLE))
              THEN TRY_CAST(f.p AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(f.p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.p AS DECIMAL(38, 18)) END AS price_dec
  FROM (SELECT *, regexp_replace(county, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k, regexp_replace(wholesale, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS p FROM ministry_prices) f
  JOIN target_counties t ON t.county = f.k
  WHERE contains(f.commodity_class, 'White_Maize') AND f.obs_date IS NOT NULL)
GROUP BY county, week_start
HAVING count(*) FILTER (WHERE late) > 0
