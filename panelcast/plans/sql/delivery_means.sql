-- Each delivery averaged on its own.
-- needs: clean_revisions
SELECT delivery, county, week_start, count(*) AS rows, CASE WHEN count(price_dec) = count(price) THEN CAST(avg(price_dec) AS DOUBLE) ELSE avg(price) END AS price
FROM clean_revisions GROUP BY delivery, county, week_start
