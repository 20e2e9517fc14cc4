WITH latest AS (
    SELECT *, CASE WHEN isfinite(tsm) AND tsm > -999 THEN tsm::DOUBLE END AS value
    FROM tsm_pixels
    QUALIFY row_number() OVER (PARTITION BY grid_id, month_start, px, py ORDER BY delivered_at DESC) = 1
)
SELECT grid_id, month_start, count(*) AS n_pixels, count(value) AS n_valid, avg(value) AS mean_tsm,
       max(delivered_at) AS last_delivered_at
FROM latest
GROUP BY ALL
