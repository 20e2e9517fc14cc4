SELECT zone_id, grid_id, px, py, product, lon, lat FROM zone_pixels
