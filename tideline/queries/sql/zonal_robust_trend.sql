WITH pairs AS (
    SELECT a.zone_id, year(b.month_start) - year(a.month_start) AS years_between,
           if(abs(b.mean_tsm - a.mean_tsm) < 1e-9, 0, b.mean_tsm - a.mean_tsm) AS difference
    FROM zone_tsm a JOIN zone_tsm b
        ON a.zone_id = b.zone_id AND month(a.month_start) = month(b.month_start) AND a.month_start < b.month_start
)
SELECT zone_id, count(*) AS n_pairs, sum(sign(difference))::BIGINT AS kendall_s, kendall_s / n_pairs AS tau,
       median(difference / years_between) AS sen_slope
FROM pairs
GROUP BY zone_id
