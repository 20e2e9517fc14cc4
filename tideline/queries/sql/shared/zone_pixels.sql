-- The pixels of each seagrass zone.
SELECT id AS zone_id, grid_id, px, py, product, lon, lat FROM shape_pixels WHERE layer = 'zones'
