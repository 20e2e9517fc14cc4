-- For archives whose files have one time record each.
WITH surface AS (
    SELECT file_path, replace(variable, 'TSM_mean', 'tsm') AS product, px, py, count(*) AS n_bands,
           if(count(value) = count(*), avg(value), NULL) AS level
    FROM netcdf_cells
    WHERE band <= 5 AND if(
        variable = 'TSM_mean', file_path LIKE '/tsm/%',
        variable IN ('no3', 'po4', 'o2') AND regexp_matches(file_path, '^/nutrients/(hindcast|forecast)/'))
    GROUP BY file_path, product, px, py
), rasters AS (
    SELECT file_path, product, if(product = 'tsm', parse_filename(file_path)[5:10], file_path[-9:-4]) AS digits,
           min(n_bands) AS n_bands, count(level) AS n_levels, avg(level) AS mean_level
    FROM surface GROUP BY ALL
)
SELECT file_path, product AS variable, try_strptime(digits || '01', '%Y%m%d')::DATE AS month_start,
       CASE WHEN month_start IS NULL THEN 'no_month'
            WHEN product <> 'tsm' AND n_bands < 5 THEN 'few_bands'
            ELSE 'loaded'
       END AS status,
       1 AS n_steps, if(status = 'loaded', n_levels, NULL) AS n_valid,
       if(status = 'loaded', mean_level, NULL) AS mean_value
FROM rasters
