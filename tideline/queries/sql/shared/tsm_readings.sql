-- The latest delivery of each pixel and month, if it is a valid value.
SELECT grid_id, month_start, px, py, tsm::DOUBLE AS tsm
FROM tsm_pixels
QUALIFY row_number() OVER (PARTITION BY grid_id, month_start, px, py ORDER BY delivered_at DESC) = 1
    AND isfinite(tsm) AND tsm > -999
