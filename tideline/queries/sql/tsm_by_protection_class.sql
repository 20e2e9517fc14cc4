WITH cover AS (
    SELECT grid_id, px, py, coalesce(status_yr, 0) AS since, if(no_take = 'All', 2, 1) AS strength
    FROM shape_pixels JOIN mpa ON layer = 'reserves' AND id = fid
), classed AS (
    SELECT r.*, CASE max(strength) WHEN 2 THEN 'full' WHEN 1 THEN 'partial' ELSE 'none' END AS protection
    FROM tsm_readings r
    LEFT JOIN cover c ON r.grid_id = c.grid_id AND r.px = c.px AND r.py = c.py AND since <= year(month_start)
    GROUP BY ALL
)
SELECT year(month_start)::INT AS year, protection, count(*) AS n_readings,
       count(DISTINCT (grid_id, px, py)) AS n_pixels, avg(tsm) AS mean_tsm, avg((tsm > 10)::INT) AS share_above_10
FROM classed
GROUP BY ALL
