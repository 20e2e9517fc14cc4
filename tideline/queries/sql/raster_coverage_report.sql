WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY grid_id, month_start, px, py, delivered_at) AS copy_no,
           rank() OVER (PARTITION BY grid_id, month_start, px, py ORDER BY delivered_at DESC) AS age
    FROM tsm_pixels
), judged AS (
    SELECT *, CASE WHEN copy_no > 1 THEN 'repeat' WHEN age > 1 THEN 'superseded'
                   WHEN isfinite(tsm) AND tsm > -999 THEN 'valid' ELSE 'nodata' END AS kind
    FROM ranked
), expected AS (
    SELECT grid_id, unnest(range(DATE '2012-01-01', DATE '2022-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM grids
    WHERE product = 'tsm'
)
SELECT grid_id, month_start, count(kind) AS n_rows,
       count(*) FILTER (kind = 'repeat') AS n_repeats, count(*) FILTER (kind = 'superseded') AS n_superseded,
       count(*) FILTER (kind = 'nodata') AS n_nodata, count(*) FILTER (kind = 'valid') AS n_valid,
       floor((epoch(min(delivered_at)) - epoch(month_start + INTERVAL 1 MONTH)) / 86400)::INT AS delay_days
FROM expected LEFT JOIN judged USING (grid_id, month_start)
GROUP BY grid_id, month_start
