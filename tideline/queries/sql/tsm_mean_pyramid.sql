SELECT grid_id, month_start, level, floor(px / 2 ^ level)::INT AS block_x, floor(py / 2 ^ level)::INT AS block_y,
       count(*) AS n_valid, avg(tsm) AS mean_tsm
FROM (SELECT *, unnest([1, 2, 3, 4]) AS level FROM tsm_readings)
GROUP BY ALL
