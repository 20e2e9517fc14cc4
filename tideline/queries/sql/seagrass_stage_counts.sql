WITH sizes AS (
    SELECT id AS fid, count(*) AS polygons, sum(len(ring)) AS coords
    FROM shape_rings
    WHERE layer = 'beds' AND ring_no = 1
    GROUP BY id
), kept AS (
    SELECT * FROM kept_beds LEFT JOIN sizes USING (fid)
)
SELECT item AS iso3,
       count(fid) AS n_raw,
       count(fid) FILTER (gis_area_k IS NULL OR isnan(gis_area_k)) AS n_no_area,
       count(n_copies) AS n_kept,
       coalesce(sum(polygons), 0)::BIGINT AS n_polygons,
       coalesce(sum(coords), 0)::BIGINT AS n_coords
FROM study_lists LEFT JOIN seagrass ON seagrass.iso3 = item LEFT JOIN kept USING (fid)
WHERE list_name = 'panel'
GROUP BY item
