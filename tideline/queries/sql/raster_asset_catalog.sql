WITH files AS (
    SELECT file_path, modified_at, string_split(file_path, '/')[-1] AS name
    FROM raster_files
    WHERE ends_with(file_path, '.nc')
), assets AS (
    SELECT *, 'tsm_month' AS collection, 'TSM_' || name[5:12] AS asset, name[5:10] AS digits
    FROM files
    WHERE starts_with(file_path, '/tsm/')
    UNION ALL BY NAME
    SELECT *, variable || '_concentration' AS collection, name[:-4] || '_' || variable || '_edit' AS asset,
           name[-9:-4] AS digits
    FROM (SELECT *, unnest(['no3', 'po4', 'o2']) AS variable FROM files)
    WHERE starts_with(file_path, '/nutrients/')
)
SELECT collection, asset, try_strptime(digits, '%Y%m')::DATE AS month_start, count(*) AS n_files,
       min(file_path) AS first_path, max(modified_at) AS last_modified_at,
       [{id: 'b1', tileset_band_index: 0, tileset_id: asset, pyramiding_policy: 'MEAN'}] AS bands
FROM assets
WHERE regexp_full_match(digits, '[0-9]{4}(0[1-9]|1[0-2])')
GROUP BY collection, asset, digits
