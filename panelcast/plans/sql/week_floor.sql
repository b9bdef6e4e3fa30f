-- Observation days and the Monday of their week.
-- needs:
SELECT CAST(obs_date AS DATE) AS obs_day, CAST(date_trunc('week', CAST(obs_date AS DATE)) AS DATE) AS week_start, count(*) AS rows
FROM ministry_prices WHERE obs_date IS NOT NULL GROUP BY 1, 2
