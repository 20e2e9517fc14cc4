SELECT zone_id, month_start, mean_tsm,
       avg(mean_tsm) OVER season AS normal,
       mean_tsm - normal AS anomaly,
       CASE WHEN min(mean_tsm) OVER season < max(mean_tsm) OVER season
            THEN anomaly / stddev_samp(mean_tsm) OVER season END AS z_score,
       avg(mean_tsm) OVER (PARTITION BY zone_id ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING) AS rolling_12
FROM zone_tsm
WINDOW season AS (PARTITION BY zone_id, month(month_start))
