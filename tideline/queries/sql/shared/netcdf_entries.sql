-- Every stored number of the variables in the readable NetCDF files, for headers of up to 8 KB.
-- The header is walked in 32-bit words, with a stack of the items that are still to come.
WITH RECURSIVE files AS (
    SELECT file_path, content, content[4:4]::BIT::UTINYINT AS version, [1, 1, 2, 4, 4, 8] AS type_bytes,
           [('0x' || word)::BIGINT FOR word IN regexp_extract_all(hex(content[:8192]), '.{8}')] AS words
    FROM raster_files WHERE file_path LIKE '%.nc' AND content[:4] IN ('CDF\x01'::BLOB, 'CDF\x02'::BLOB)
), walk(file_path, here, todo, holder) AS (
    SELECT file_path, 3::BIGINT, ['dimensions', 'attributes', 'variables'], NULL::BIGINT FROM files
    UNION ALL
    SELECT file_path,
           CASE todo[1]
               WHEN 'dimension' THEN body + 1
               WHEN 'variable' THEN body + 1 + words[body]
               WHEN 'attribute' THEN body + 2 + (words[body + 1] * type_bytes[words[body]] + 3) // 4
               WHEN 'place' THEN here + 2 + version
               ELSE here + 2
           END,
           CASE WHEN todo[1] = 'variable' THEN ['attributes', 'place']
                WHEN todo[1] LIKE '%s' THEN repeat([todo[1][:-2]], words[here + 1])
                ELSE []
           END || todo[2:],
           if(todo[1] = 'variable', here, holder)
    FROM (SELECT *, here + 1 + (words[here] + 3) // 4 AS body FROM walk JOIN files USING (file_path))
    WHERE len(todo) > 0 AND here <= len(words)
), items AS (
    SELECT *, todo[1] AS kind, here + 1 + (words[here] + 3) // 4 AS body,
           try(decode(content[4 * here + 1:4 * here + words[here]])) AS name
    FROM walk JOIN files USING (file_path) WHERE file_path IN (SELECT file_path FROM walk WHERE len(todo) = 0)
), dimensions AS (
    SELECT file_path, list({name: name, size: coalesce(nullif(words[body], 0), words[2])} ORDER BY here) AS known
    FROM items WHERE kind = 'dimension' GROUP BY file_path
), declared AS (
    SELECT file_path, here AS holder, name, [known[id + 1] FOR id IN words[body + 1:body + words[body]]] AS axes
    FROM items JOIN dimensions USING (file_path) WHERE kind = 'variable'
), spans AS (
    SELECT file_path, holder, '' AS name, words[here] AS code, words[here + 1 + version] AS start,
           coalesce(list_product([axis.size FOR axis IN axes]), 1)::BIGINT * type_bytes[code] AS n_bytes
    FROM items JOIN declared USING (file_path, holder) WHERE kind = 'place'
    UNION ALL
    SELECT file_path, holder, name, words[body], 4 * (body + 1), words[body + 1] * type_bytes[words[body]]
    FROM items WHERE kind = 'attribute'
), arrays AS (
    SELECT file_path, holder, name, coalesce(start + n_bytes <= octet_length(content), false) AS is_whole,
           hex(content[start + 1:start + n_bytes]) AS digits,
           [CASE code WHEN 1 THEN bits::TINYINT::DOUBLE WHEN 3 THEN bits::SMALLINT WHEN 4 THEN bits::INTEGER
                      WHEN 5 THEN bits::FLOAT WHEN 6 THEN bits::DOUBLE END
            FOR bits IN [unhex(one)::BIT FOR one IN regexp_extract_all(digits, repeat('..', type_bytes[code]))]
           ] AS numbers
    FROM spans JOIN files USING (file_path) QUALIFY bool_and(is_whole) OVER (PARTITION BY file_path)
), decoded AS (
    SELECT file_path, declared.name, axes, any_value(numbers) FILTER (arrays.name = '') AS numbers,
           any_value(numbers[1]) FILTER (arrays.name = '_FillValue') AS fill,
           coalesce(any_value(numbers[1]) FILTER (arrays.name = 'scale_factor'), 1) AS scale,
           coalesce(any_value(numbers[1]) FILTER (arrays.name = 'add_offset'), 0) AS shift
    FROM declared JOIN arrays USING (file_path, holder) GROUP BY ALL
)
SELECT * EXCLUDE (numbers), generate_subscripts(numbers, 1) - 1 AS place, unnest(numbers) AS number FROM decoded
