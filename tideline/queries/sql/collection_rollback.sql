WITH late AS (
    SELECT * FROM tsm_pixels WHERE epoch(delivered_at) >= epoch(DATE '2021-01-01')
),
restored AS (
    SELECT grid_id, month_start, px, py, tsm::DOUBLE AS back
    FROM tsm_pixels WHERE epoch(delivered_at) < epoch(DATE '2021-01-01')
    QUALIFY row_number() OVER (PARTITION BY grid_id, month_start, px, py ORDER BY delivered_at DESC) = 1
        AND isfinite(tsm) AND tsm > -999
)
SELECT month_start, count(back) AS n_pixels, count(DISTINCT grid_id) FILTER (back IS NOT NULL) AS n_assets,
       avg(back) AS mean_tsm, count(*) FILTER (tsm IS NULL) AS n_added, count(*) FILTER (back != tsm) AS n_revised,
       count(*) FILTER (back IS NULL) AS n_withdrawn
FROM restored FULL JOIN tsm_readings USING (grid_id, month_start, px, py)
WHERE EXISTS (FROM late)
GROUP BY month_start
