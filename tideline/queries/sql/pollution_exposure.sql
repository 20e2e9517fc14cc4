SELECT variable, zone_id, iso3,
       (row_number() OVER (PARTITION BY variable, iso3 ORDER BY round(slope, 9) DESC, zone_id))::INT AS priority,
       slope, n_months, mean_level
FROM zone_trends JOIN seagrass_zones USING (zone_id)
WHERE variable IN ('tsm', 'no3') AND round(slope, 9) > 0
QUALIFY priority <= 10
