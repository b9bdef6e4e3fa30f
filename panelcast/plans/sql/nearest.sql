-- Brute-force nearest other candidate; ties go to the smaller name.
-- needs: nn_candidates
SELECT county, neighbor, distance_km FROM (
  SELECT county, neighbor, distance_km,
         row_number() OVER (PARTITION BY county ORDER BY distance_km, neighbor) AS rk
  FROM (
    SELECT h.county, h.neighbor, 2 * 6371.0 * atan2(sqrt(least(h.a, 1.0)), sqrt(1 - least(h.a, 1.0))) AS distance_km
    FROM (
      SELECT a.county, b.county AS neighbor,
             sin((radians(b.lat) - radians(a.lat)) / 2) * sin((radians(b.lat) - radians(a.lat)) / 2)
             + cos(radians(a.lat)) * cos(radians(b.lat))
               * sin((radians(b.lon) - radians(a.lon)) / 2) * sin((radians(b.lon) - radians(a.lon)) / 2) AS a
      FROM nn_candidates a JOIN nn_candidates b ON a.county <> b.county) h))
WHERE rk = 1
