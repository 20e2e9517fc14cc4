WITH released AS (
    SELECT month_start, if(max(epoch(delivered_at)) < epoch(DATE '2021-01-01'), 1, 2) AS release_no
    FROM tsm_pixels GROUP BY month_start
)
SELECT zone_id, 'tsm' AS variable, month_start, n_pixels AS n_values, mean_tsm AS value, release_no
FROM zone_tsm JOIN released USING (month_start)
