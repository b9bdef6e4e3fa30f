-- Row-level cleaning of the target feed.
-- needs: clean_market
SELECT county, obs_date, week_start, raw_price, price FROM clean_market
