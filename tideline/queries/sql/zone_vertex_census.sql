SELECT zone_id, source_file,
       row_number() OVER (ORDER BY source_file, zone_id) - 1 AS row_no,
       row_number() OVER (PARTITION BY source_file ORDER BY zone_id) - 1 AS zone_index,
       (count(*) FILTER (ring_no = 1))::INT AS n_polygons,
       (count(*) FILTER (ring_no > 1))::INT AS n_holes,
       coalesce(sum(len(ring)) FILTER (ring_no = 1), 0)::INT AS n_coords,
       n_coords > 1000 AS oversized
FROM seagrass_zones LEFT JOIN shape_rings ON shape_rings.layer = 'zones' AND id = zone_id
GROUP BY zone_id, source_file
