WITH country_pixels AS (
    SELECT DISTINCT iso3, grid_id, px, py FROM zone_pixels JOIN seagrass_zones USING (zone_id) WHERE iso3 IS NOT NULL
), by_month AS (
    SELECT iso3, variable, month_start, avg(value) AS value
    FROM pixel_values JOIN country_pixels USING (grid_id, px, py)
    GROUP BY ALL
), by_year AS (
    SELECT iso3, variable, year(month_start)::INT AS year, count(*)::INT AS n_months, avg(value) AS mean_value
    FROM by_month
    GROUP BY ALL
)
SELECT a.*, a.mean_value - b.mean_value AS change
FROM by_year a LEFT JOIN by_year b ON a.iso3 = b.iso3 AND a.variable = b.variable AND a.year = b.year + 1
