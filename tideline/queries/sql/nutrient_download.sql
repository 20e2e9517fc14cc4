SELECT listed.*, served.content IS NOT NULL AS ok, octet_length(served.content) AS n_bytes,
       sha256(served.content) AS sha256
FROM (
    SELECT file_path, split_part(file_path, '/', 3) AS source, split_part(file_path, '/', 4)::INT AS year,
           split_part(file_path, '/', 5) AS file_name,
           concat_ws('/', '/nutrients', source, left(right(file_name, 9), -5), file_name) AS remote_path
    FROM raster_files
    WHERE regexp_full_match(file_path, '/nutrients/(hindcast|forecast)/[0-9]{4}/[^/]+')
) listed
LEFT JOIN raster_files served ON served.file_path = listed.remote_path
