-- Per pixel, month and nutrient: the valid readings in bands 1 to 5, and their mean if there are five.
WITH latest AS (
    SELECT *
    FROM nutrient_pixels
    WHERE band BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY grid_id, month_start, px, py, band ORDER BY delivered_at DESC) = 1
), readings AS (
    SELECT *, unnest(['no3', 'po4', 'o2']) AS variable, unnest([no3, po4, o2])::DOUBLE AS reading FROM latest
)
SELECT grid_id, month_start, px, py, variable,
       count(*) AS n_arrived,
       max(delivered_at) AS last_delivered_at,
       (count(*) FILTER (isfinite(reading) AND reading > -999))::INT AS n_bands,
       CASE WHEN n_bands = 5 THEN avg(reading) END AS value
FROM readings
GROUP BY grid_id, month_start, px, py, variable
