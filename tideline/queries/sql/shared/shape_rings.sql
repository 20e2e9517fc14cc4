-- The stored rings of three layers as lists of [x, y]. Ring 1 of a polygon is its outer ring.
WITH shapes AS (
    SELECT 'zones' AS layer, zone_id AS id, geometry FROM seagrass_zones
    UNION ALL SELECT 'reserves', fid, geometry FROM mpa
    UNION ALL SELECT 'beds', fid, geometry FROM seagrass
), nested AS (
    SELECT layer, id, st_asgeojson(st_geomfromwkb(geometry))::JSON AS shape,
           CASE shape ->> 'type'
               WHEN 'Polygon' THEN json_array(shape -> 'coordinates')
               ELSE shape -> 'coordinates'
           END::DOUBLE[][][][] AS polygons
    FROM shapes
), polygons AS (
    SELECT layer, id, generate_subscripts(polygons, 1) AS polygon_no, unnest(polygons) AS rings FROM nested
)
SELECT layer, id, polygon_no, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM polygons
