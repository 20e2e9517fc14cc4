WITH shapes AS (
    SELECT id AS fid, list_sort(list(DISTINCT vertex)) AS shape
    FROM (SELECT id, unnest(ring) AS vertex FROM shape_rings WHERE layer = 'beds')
    GROUP BY id
), by_shape AS (
    SELECT iso3, shape, count(*) AS listed, count(n_copies) AS kept
    FROM seagrass LEFT JOIN shapes USING (fid) LEFT JOIN kept_beds USING (fid)
    WHERE iso3 IS NOT NULL
    GROUP BY ALL
)
SELECT iso3, sum(listed)::BIGINT AS n_rows, sum(kept)::BIGINT AS n_kept, count(shape) AS n_shapes,
       count(shape) FILTER (kept = 0) AS n_lost, count(shape) FILTER (kept > 1) AS n_doubled
FROM by_shape
GROUP BY iso3
