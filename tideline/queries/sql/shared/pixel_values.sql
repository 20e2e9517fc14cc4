-- The valid values of all variables.
SELECT grid_id, month_start, px, py, 'tsm' AS variable, tsm AS value FROM tsm_readings
UNION ALL
SELECT grid_id, month_start, px, py, variable, value FROM nutrient_means WHERE value IS NOT NULL
