SELECT 'tsm' AS variable, month_start, 'grid:' || grid_id AS file_path, strftime(month_start, 'TSM_%Y%m%d') AS asset,
       count(*) FILTER (level = 1) AS n_valid, avg(tsm) AS mean,
       count(DISTINCT (level, floor(px / 2 ^ level), floor(py / 2 ^ level))) AS n_blocks
FROM (SELECT *, unnest([1, 2, 3, 4]) AS level FROM tsm_readings)
GROUP BY grid_id, month_start
