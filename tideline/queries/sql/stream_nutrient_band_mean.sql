SELECT grid_id, month_start, px, py,
       max(value) FILTER (variable = 'no3') AS no3,
       max(value) FILTER (variable = 'po4') AS po4,
       max(value) FILTER (variable = 'o2') AS o2,
       max(last_delivered_at) AS complete_at
FROM nutrient_means
WHERE n_arrived = 5
GROUP BY ALL
