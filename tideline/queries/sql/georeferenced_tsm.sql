SELECT tsm_readings.*, x0 + (px + 0.5) * dx AS lon, y0 + (py + 0.5) * dy AS lat
FROM tsm_readings LEFT JOIN grids USING (grid_id)
