-- The live records of the complete polygon Shapefile sets, each found through its entry in the .shx index.
-- Bits read as big-endian numbers, so little-endian ones are turned around first.
WITH members AS (
    SELECT file_path[:-4] || 'shp' AS path,
           any_value(content) FILTER (file_path LIKE '%.shp') AS shp,
           any_value(content) FILTER (file_path LIKE '%.shx') AS shx,
           any_value(content) FILTER (file_path LIKE '%.dbf') AS dbf,
           any_value(content) FILTER (file_path LIKE '%.cpg') AS cpg
    FROM source_files GROUP BY path
), complete AS (
    SELECT *, try((dbf[8:8] || dbf[7:7] || dbf[6:6] || dbf[5:5])::BIT::INTEGER) AS n_records,
           try((dbf[10:10] || dbf[9:9])::BIT::USMALLINT::BIGINT) AS table_start,
           try((dbf[12:12] || dbf[11:11])::BIT::USMALLINT::BIGINT) AS row_bytes
    FROM members
    WHERE octet_length(shp) >= 2 * try(shp[25:28]::BIT::INTEGER)
      AND octet_length(shx) >= 2 * try(shx[25:28]::BIT::INTEGER)
      AND octet_length(dbf) >= table_start + n_records * row_bytes
), fields AS (
    SELECT path, rtrim(decode(dbf[place + 1:place + 11]), chr(0)) AS field,
           dbf[place + 17:place + 17]::BIT::UTINYINT AS width,
           (1 + sum(width) OVER (PARTITION BY path ORDER BY place))::BIGINT AS field_end
    FROM (SELECT *, unnest(range(32, table_start - 32, 32)) AS place FROM complete)
), live AS (
    SELECT path, record_no, cpg, 2 * shx[101 + 8 * record_no:104 + 8 * record_no]::BIT::INTEGER + 8 AS start,
           shp[start + 1:start + 2 * shx[105 + 8 * record_no:108 + 8 * record_no]::BIT::INTEGER] AS shape,
           dbf[table_start + record_no * row_bytes + 1:table_start + (record_no + 1) * row_bytes] AS cells
    FROM (SELECT *, unnest(range(n_records)) AS record_no FROM complete) WHERE cells[1:1] <> '*'::BLOB
), texts AS (
    SELECT path, record_no, field, cells[field_end - width + 1:field_end] AS cell,
           array_to_string([chr(cell[i:i]::BIT::UTINYINT) FOR i IN generate_series(1, width)], '') AS latin,
           nullif(rtrim(if(decode(cpg) ILIKE 'utf%8%', try(decode(cell)), latin), ' '), '') AS text
    FROM live JOIN fields USING (path)
), counted AS (
    SELECT path, record_no, shape, (shape[40:40] || shape[39:39] || shape[38:38] || shape[37:37])::BIT::INTEGER AS n,
           [(shape[i + 3:i + 3] || shape[i + 2:i + 2] || shape[i + 1:i + 1] || shape[i:i])::BIT::INTEGER
            FOR i IN range(45, 45 + 4 * n, 4) || [41]] AS firsts,
           [list_reduce([shape[j:j] FOR j IN range(i, i + 8)], lambda a, b: b || a)::BIT::DOUBLE
            FOR i IN range(45 + 4 * n, 45 + 4 * n + 16 * firsts[-1], 8)] AS coords
    FROM live WHERE shape[1:1] <> '\x00'::BLOB
), rings AS (
    SELECT path, record_no,
           [coalesce(list_sum([(coords[2 * i + 1] - coords[2 * i - 1]) * (coords[2 * i + 2] + coords[2 * i]) / 2
                               FOR i IN range(firsts[ring] + 1, firsts[ring + 1])]), 0)
            FOR ring IN generate_series(1, n)] AS clockwise_areas
    FROM counted
)
SELECT path AS file_path, record_no::INTEGER AS record_no, any_value(text) FILTER (field = 'NAME') AS name,
       any_value(try_cast(text AS DOUBLE)) FILTER (field = 'DEPTH_M') AS depth_m,
       len([a FOR a IN clockwise_areas IF a >= 0])::INTEGER AS n_polygons,
       len([a FOR a IN clockwise_areas IF a < 0])::INTEGER AS n_holes, list_sum(clockwise_areas) AS area
FROM texts LEFT JOIN rings USING (path, record_no) GROUP BY path, record_no, clockwise_areas
