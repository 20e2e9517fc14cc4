-- The least-squares line through each zone's monthly values of 2012 to 2021.
SELECT zone_id, variable, count(*)::INT AS n_months, avg(value) AS mean_level,
       CASE WHEN count(*) > 1 THEN regr_slope(value, elapsed) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(value, elapsed) END AS intercept,
       CASE WHEN min(value) < max(value) THEN corr(value, elapsed) ^ 2 END AS r2
FROM (SELECT *, date_diff('month', DATE '2012-01-01', month_start) AS elapsed FROM zone_values)
WHERE elapsed BETWEEN 0 AND 119
GROUP BY zone_id, variable
