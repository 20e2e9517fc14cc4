-- The monthly mean of every variable in every zone.
SELECT zone_id, variable, month_start, avg(value) AS value
FROM pixel_values JOIN zone_pixels USING (grid_id, px, py)
GROUP BY ALL
