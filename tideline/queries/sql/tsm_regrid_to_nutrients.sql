WITH placed AS (
    SELECT month_start, tsm, x0 + (px + 0.5) * dx AS x, y0 + (py + 0.5) * dy AS y
    FROM tsm_readings JOIN grids USING (grid_id)
), coarse AS (
    SELECT grid_id, floor((x - x0) / dx)::INT AS px, floor((y - y0) / dy)::INT AS py, month_start,
           count(*) AS n_tsm, avg(tsm) AS mean_tsm
    FROM placed JOIN grids ON product = 'nutrient' AND x >= x0 AND x <= x0 + width * dx
    WHERE px < width AND py >= 0 AND py < height
    GROUP BY ALL
)
SELECT coarse.*, value AS no3
FROM coarse LEFT JOIN (SELECT * FROM nutrient_means WHERE variable = 'no3') USING (grid_id, px, py, month_start)
