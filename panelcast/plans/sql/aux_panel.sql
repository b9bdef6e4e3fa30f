-- Auxiliary weekly panel: mean of non-null prices per listed region and week.
-- needs: clean_ministry
SELECT county, week_start, CASE WHEN count(price_dec) = count(price) THEN CAST(avg(price_dec) AS DOUBLE) ELSE avg(price) END AS price FROM clean_ministry GROUP BY county, week_start
