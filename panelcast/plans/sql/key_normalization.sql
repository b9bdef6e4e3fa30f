-- Raw region spellings, trimmed key and whether it is listed.
-- needs:
SELECT k.raw_county, k.clean, (t.county IS NOT NULL) AS listed, k.rows FROM (
  SELECT county AS raw_county, regexp_replace(county, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS clean, count(*) AS rows
  FROM ministry_prices WHERE county IS NOT NULL GROUP BY county) k
LEFT JOIN target_counties t ON t.county = k.clean
