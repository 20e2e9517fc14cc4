SELECT grid_id, month_start, px, py, variable, x0 + (px + 0.5) * dx AS lon, y0 + (py + 0.5) * dy AS lat, n_bands, value
FROM nutrient_means LEFT JOIN grids USING (grid_id)
