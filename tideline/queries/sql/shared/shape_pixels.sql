-- The pixels whose centre an outer ring winds around or passes through, and no hole has inside it.
WITH edges AS (
    SELECT layer, id, polygon_no, ring_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM shape_rings
    WHERE layer <> 'beds'
), boxes AS (
    SELECT layer, id, polygon_no, min(a[1]) AS xmin, max(a[1]) AS xmax, min(a[2]) AS ymin, max(a[2]) AS ymax
    FROM edges
    GROUP BY ALL
), pixel_columns AS (
    SELECT *, unnest(range(greatest(0, floor((xmin - x0) / dx))::INT, least(width, ceil((xmax - x0) / dx))::INT)) AS px
    FROM boxes JOIN grids ON xmax >= x0 AND xmin <= x0 + width * dx
), candidates AS (
    SELECT *, unnest(range(greatest(0, floor(least((ymin - y0) / dy, (ymax - y0) / dy)))::INT,
                           least(height, ceil(greatest((ymin - y0) / dy, (ymax - y0) / dy)))::INT)) AS py
    FROM pixel_columns
), sides AS (
    SELECT *, x0 + (px + 0.5) * dx AS lon, y0 + (py + 0.5) * dy AS lat,
           sign((b[1] - a[1]) * (lat - a[2]) - (b[2] - a[2]) * (lon - a[1])) AS side,
           (b[2] > lat)::INT - (a[2] > lat)::INT AS rise
    FROM candidates JOIN edges USING (layer, id, polygon_no)
), by_ring AS (
    SELECT layer, id, polygon_no, ring_no, grid_id, px, py, product, lon, lat,
           sum(if(side = rise, rise, 0)) <> 0 AS wound,
           bool_or(side = 0 AND (lon - a[1]) * (lon - b[1]) <= 0 AND (lat - a[2]) * (lat - b[2]) <= 0) AS on_ring
    FROM sides
    GROUP BY ALL
)
SELECT DISTINCT layer, id, grid_id, px::INT AS px, py::INT AS py, product, lon, lat
FROM by_ring
GROUP BY layer, id, polygon_no, grid_id, px, py, product, lon, lat
HAVING bool_and(on_ring OR wound = (ring_no = 1))
