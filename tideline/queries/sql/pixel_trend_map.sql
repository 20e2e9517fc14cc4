SELECT grid_id, px, py, x0 + (px + 0.5) * dx AS lon, y0 + (py + 0.5) * dy AS lat,
       count(*)::INT AS n_months, avg(tsm) AS mean_tsm,
       CASE WHEN count(*) > 1 THEN regr_slope(tsm, date_diff('month', DATE '2012-01-01', month_start)) END AS slope
FROM tsm_readings LEFT JOIN grids USING (grid_id)
WHERE year(month_start) BETWEEN 2012 AND 2021
GROUP BY ALL
