"""Pixel-by-pixel reference implementations of the raster neighbourhood operators."""

from tests.support.dataset import group_by, mean
from tests.support.graphs import connected_component_labels


def patches(cells):
    """Aggregate (month, x, y, value) cells into one (month, x, y, n_cells, mean, peak) row per 4-connected patch."""
    values = {cell[:3]: cell[3] for cell in cells}
    edges = [
        ((m, x, y), other)
        for m, x, y in values
        for other in ((m, x + 1, y), (m, x, y + 1))
        if other in values
    ]
    components = group_by(values, connected_component_labels(values, edges).get)
    return [
        (*root, len(group), mean(map(values.get, group)), max(map(values.get, group)))
        for root, group in components.items()
    ]


def fill_raster_gaps(readings, n_steps):
    """Iteratively fill missing pixels with the mean of their known neighbours.

    Takes (grid, month, px, py, value) rows and returns a (grid, month, px, py, step, value) row for each gap.
    """
    result = []
    for grid_id, grid_rows in group_by(readings, lambda row: row[0]).items():
        sea_pixels = {row[2:4] for row in grid_rows}
        for month, month_rows in group_by(grid_rows, lambda row: row[1]).items():
            known = {row[2:4]: row[4] for row in month_rows}
            for step in range(1, n_steps + 1):
                neighbours_by_gap = {
                    (x, y): {(x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)}
                    & known.keys()
                    for x, y in sea_pixels - known.keys()
                }
                filled = {
                    gap: mean(map(known.get, neighbours))
                    for gap, neighbours in neighbours_by_gap.items()
                    if neighbours
                }
                result += [
                    (grid_id, month, *gap, step, value) for gap, value in filled.items()
                ]
                known |= filled
            result += [
                (grid_id, month, *gap, None, None) for gap in sea_pixels - known.keys()
            ]
    return result
