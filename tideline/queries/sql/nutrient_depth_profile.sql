WITH levels AS (
    SELECT file_path, split_part(parse_filename(file_path), '_', -2) AS tile, split_part(file_path, '/', 3) AS source,
           try_strptime(file_path[-9:-4] || '01', '%Y%m%d')::DATE AS month_start, variable, band,
           count(value) AS n_valid, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM netcdf_cells WHERE file_path LIKE '/nutrients/%' AND variable IN ('no3', 'po4', 'o2') GROUP BY ALL
), depths AS (
    SELECT file_path, place + 1 AS band, number AS depth FROM netcdf_entries WHERE name = 'depth'
)
SELECT tile, month_start, variable, band, depth, source, n_valid, mean_value, min_value, max_value
FROM levels LEFT JOIN depths USING (file_path, band)
WHERE source IN ('hindcast', 'forecast') AND month_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tile, month_start, variable, band ORDER BY source DESC, file_path DESC) = 1
