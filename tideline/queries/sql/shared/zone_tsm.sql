-- Monthly statistics of suspended matter in every zone.
SELECT zone_id, month_start, count(*) AS n_pixels, avg(tsm) AS mean_tsm, min(tsm) AS min_tsm, max(tsm) AS max_tsm
FROM tsm_readings JOIN zone_pixels USING (grid_id, px, py)
GROUP BY ALL
