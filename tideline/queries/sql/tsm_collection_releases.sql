WITH held AS MATERIALIZED (
    SELECT release_no, grid_id, month_start, px, py, tsm::DOUBLE AS tsm
    FROM (SELECT *, unnest([1, 2, 3]) AS release_no FROM tsm_pixels)
    WHERE release_no = 3 OR epoch(delivered_at) < epoch([DATE '2017-01-01', DATE '2021-01-01'][release_no])
    QUALIFY row_number() OVER (PARTITION BY release_no, grid_id, month_start, px, py ORDER BY delivered_at DESC) = 1
        AND isfinite(tsm) AND tsm > -999
),
blocks AS (
    SELECT release_no, month_start, count(*) AS n_blocks, avg(mean) AS block_mean
    FROM (
        SELECT release_no, month_start, avg(tsm) AS mean
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS level FROM held)
        GROUP BY release_no, month_start, grid_id, level, floor(px / 2 ^ level), floor(py / 2 ^ level))
    GROUP BY ALL
),
compared AS (
    SELECT release_no, month_start, count(tsm) AS n_pixels, count(DISTINCT grid_id) FILTER (tsm IS NOT NULL) AS n_assets,
           avg(tsm) AS mean_tsm, count(*) FILTER (was IS NULL) AS n_added, count(*) FILTER (was != tsm) AS n_revised,
           count(*) FILTER (tsm IS NULL) AS n_withdrawn
    FROM held
    FULL JOIN (SELECT release_no + 1 AS release_no, grid_id, month_start, px, py, tsm AS was FROM held)
        USING (release_no, grid_id, month_start, px, py)
    GROUP BY ALL
)
SELECT release_no, month_start, n_pixels, n_assets, coalesce(n_blocks, 0) AS n_blocks, mean_tsm, block_mean,
       n_added, n_revised, n_withdrawn
FROM compared LEFT JOIN blocks USING (release_no, month_start)
WHERE release_no <= 3
