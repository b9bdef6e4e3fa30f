-- Used rows of the market_prices feed: white-maize label, present date, trimmed listed region; parsed price.
-- needs:
SELECT f.k AS county,
       CAST(f.obs_date AS DATE) AS obs_date,
       CAST(date_trunc('week', CAST(f.obs_date AS DATE)) AS DATE) AS week_start,
       f.wholesale AS raw_price,
       CASE WHEN regexp_full_match(f.p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f.p AS DOUBLE))
            THEN TRY_CAST(f.p AS DOUBLE) END AS price,
       CASE WHEN regexp_full_match(f.p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.p AS DECIMAL(38, 18)) END AS price_dec
FROM (SELECT *, regexp_replace(county, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k, regexp_replace(wholesale, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS p FROM market_prices) f
JOIN target_counties t ON t.county = f.k
WHERE contains(f.commodity_class, 'White_Maize') AND f.obs_date IS NOT NULL
