SELECT n.zone_id, date_diff('month', n.month_start, t.month_start)::INT AS lag_months, count(*)::INT AS n_pairs,
       CASE WHEN count(*) >= 3 AND min(n.value) < max(n.value) AND min(t.value) < max(t.value)
            THEN corr(n.value, t.value) END AS correlation
FROM zone_values n JOIN zone_values t ON n.zone_id = t.zone_id AND n.variable = 'no3' AND t.variable = 'tsm'
WHERE lag_months BETWEEN 0 AND 3
GROUP BY ALL
