-- Training and validation rows with their weight.
-- needs: features
SELECT county, week_start, split, weight FROM features WHERE split <> 'none'
