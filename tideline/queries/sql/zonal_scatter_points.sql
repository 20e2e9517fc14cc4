SELECT zone_id, month_start, variable, value,
       intercept + slope * date_diff('month', DATE '2012-01-01', month_start) AS fitted
FROM zone_values JOIN zone_trends USING (zone_id, variable)
WHERE year(month_start) BETWEEN 2012 AND 2021
