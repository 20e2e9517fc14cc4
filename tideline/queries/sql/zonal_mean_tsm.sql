WITH calendar AS (
    SELECT zone_id, iso3, unnest(range(DATE '2012-01-01', DATE '2022-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM seagrass_zones
)
SELECT zone_id, month_start, iso3, coalesce(n_pixels, 0) AS n_pixels, mean_tsm, min_tsm, max_tsm
FROM calendar LEFT JOIN zone_tsm USING (zone_id, month_start)
