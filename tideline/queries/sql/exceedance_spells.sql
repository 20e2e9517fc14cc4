WITH turbid AS (
    SELECT *, month_start - to_months(row_number() OVER (PARTITION BY zone_id ORDER BY month_start)::INT) AS spell
    FROM zone_tsm
    WHERE mean_tsm > 5
)
SELECT zone_id, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS n_months,
       avg(mean_tsm) AS mean_tsm, max(turbid.mean_tsm) AS peak_tsm,
       first(month_start ORDER BY turbid.mean_tsm DESC, month_start) AS peak_month
FROM turbid
GROUP BY zone_id, spell
HAVING count(*) >= 3
