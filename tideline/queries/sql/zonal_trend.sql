SELECT zone_id, variable, n_months, slope, intercept, r2 FROM zone_trends
