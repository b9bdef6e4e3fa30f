-- Product labels of the auxiliary feed, row counts and whether the filter keeps them.
-- needs:
SELECT commodity_class, count(*) AS rows, coalesce(contains(commodity_class, 'White_Maize'), false) AS kept
FROM ministry_prices GROUP BY commodity_class
