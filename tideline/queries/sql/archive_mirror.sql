SELECT file_path, CASE WHEN content IS NULL THEN 'failed' ELSE 'mirrored' END AS state,
       octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM raster_files
