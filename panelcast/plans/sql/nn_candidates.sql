-- Listed regions with both coordinates.
-- needs:
SELECT l.key AS county, l.lat, l.lon FROM county_locations l JOIN target_counties t ON t.county = l.key
WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL
