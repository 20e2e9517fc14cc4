"""Zonal statistics: assign pixels to zones and join readings to that assignment.

Geometry operations run once per zone and grid, not per month. Only pixels under each polygon
are visited, so a global grid costs no more than a regional one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import boxes
from tideline.functions import geometry as geo
from tideline.functions.jvm import call
from tideline.operators.cells import CellGrid
from tideline.operators.rasters import GRID_FIELDS, PIXEL_KEYS, explode_grids_to_blocks
from tideline.runtime import MAX_BROADCAST_BYTES, checkpoint, size_in_bytes

_BLOCK_GRID = CellGrid(4.0)


def assign_pixels_to_zones(
    zones: DataFrame, grids: DataFrame, cell_grid: CellGrid = _BLOCK_GRID
) -> DataFrame:
    """Pair each zone's attributes with the pixels whose centres are inside or on its repaired geometry.

    Zones with identical attributes are treated as one. Zones are rasterized one piece at a time, so
    rasters with more than a few hundred pixels per degree need a finer ``cell_grid``.
    """
    return _rasterize(zones, grids, cell_grid, "geom_pixel_centres").distinct()


def compute_pixel_weights(
    zones: DataFrame, grids: DataFrame, cell_grid: CellGrid = _BLOCK_GRID
) -> DataFrame:
    """Pair each zone's attributes with the pixels it overlaps, using the intersection area as ``weight``."""
    overlaps = _rasterize(zones, grids, cell_grid, "geom_pixel_shares")
    weights = overlaps.groupBy(*overlaps.drop("area").columns).agg(
        F.sum("area").alias("weight")
    )
    return weights.filter(F.col("weight") >= geo.MIN_AREA)


def _rasterize(
    zones: DataFrame, grids: DataFrame, cell_grid: CellGrid, function_name: str
) -> DataFrame:
    box = F.col("box")
    block_size = max(cell_grid.size, _BLOCK_GRID.size)
    x, y = boxes.centre(box)
    pixels = F.inline(call(function_name, "geometry", F.struct(*GRID_FIELDS)))
    return (
        cell_grid.cut(zones)
        .withColumns(
            {"block_x": F.floor(x / block_size), "block_y": F.floor(y / block_size)}
        )
        .join(
            explode_grids_to_blocks(grids.select("grid_id", *GRID_FIELDS), block_size),
            ["block_x", "block_y"],
        )
        .filter(boxes.near(box, F.col("extent")))
        .select(*zones.drop("geometry").columns, "grid_id", pixels)
    )


class ZoneIndex:
    """A checkpointed pixel-to-zone assignment, broadcast when its measured size is within the threshold."""

    def __init__(
        self, assignment: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        self._assignment = checkpoint(assignment)
        self._max_bytes = max_broadcast_bytes
        self._small = size_in_bytes(self._assignment) <= max_broadcast_bytes

    def attach(self, pixels: DataFrame, how: str = "inner") -> DataFrame:
        """Join each pixel row to every zone it is assigned to."""
        # Hint explicitly: Spark would estimate the size from the source geometries, which can be far smaller.
        return pixels.join(
            self._assignment.hint("broadcast" if self._small else "merge"),
            PIXEL_KEYS,
            how,
        )

    def narrow(self, pixels: DataFrame) -> DataFrame:
        """Filter out pixels far from every zone during the scan, to avoid shuffling open-sea rows.

        If the assignment is too large to broadcast, try progressively coarser pixel blocks instead.
        """
        if self._small:
            return self.attach(pixels, "left_semi")
        for bits in (3, 6, 9):
            block_cols = {
                "_x": F.shiftright("px", bits),
                "_y": F.shiftright("py", bits),
            }
            blocks = checkpoint(
                self._assignment.withColumns(block_cols)
                .select("grid_id", *block_cols)
                .distinct()
            )
            if size_in_bytes(blocks) <= self._max_bytes:
                nearby_pixels = pixels.withColumns(block_cols).join(
                    F.broadcast(blocks), blocks.columns, "left_semi"
                )
                return nearby_pixels.drop(*block_cols)
        return pixels
