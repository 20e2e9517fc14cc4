SELECT zone_id, month_start, iso3, mean_tsm, n_pixels, max_tsm AS peak_tsm
FROM zone_tsm JOIN seagrass_zones USING (zone_id)
WHERE mean_tsm > 10
