-- Row count and latest prices per region of the merged panel.
-- needs: merged_panel
SELECT county, count(*) AS n_rows,
       max(CASE WHEN rk = 1 THEN price END) AS last,
       max(CASE WHEN rk = 2 THEN price END) AS second,
       max(CASE WHEN rk = 3 THEN price END) AS third,
       CASE WHEN count(CASE WHEN rk <= 3 THEN 1 END) = count(CASE WHEN rk <= 3 THEN price END)
            THEN avg(CASE WHEN rk <= 3 THEN price END) END AS mean_last_3,
       CASE WHEN count(CASE WHEN rk <= 6 THEN 1 END) = count(CASE WHEN rk <= 6 THEN price END)
            THEN avg(CASE WHEN rk <= 6 THEN price END) END AS mean_last_6
FROM (SELECT *, row_number() OVER (PARTITION BY county ORDER BY week_start DESC) AS rk FROM merged_panel)
GROUP BY county
