"""Spatial joins, implemented as an equi-join on grid cell, a native bounding box filter and an exact predicate.

Inputs are geometry pieces split by the same :class:`CellGrid`. The right side's ``geometry``, ``box`` and
``area`` are returned with the prefix ``other_``. Two geometries can intersect in several cells, so results
have one row per pair of pieces, which callers must aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions import boxes
from tideline.functions import geometry as geo
from tideline.operators.cells import CellGrid
from tideline.operators.sweep import sweep_join
from tideline.runtime import checkpoint_all


def find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    grid: CellGrid,
    on: Sequence[str] = (),
    distance: float = 0.0,
) -> DataFrame:
    """Return pairs of pieces with equal ``on`` keys whose bounding boxes are within ``distance``.

    Pairs can span cell boundaries: ``cell`` is the left piece's cell and ``other_cell`` is the right piece's.
    """
    search_distance = distance + geo.CONTACT_TOLERANCE
    search_box = boxes.expand(F.col("box"), search_distance)
    probes = left.withColumn("other_cell", F.explode(grid.cells_under(search_box)))
    joined = _join_in_cells(
        probes,
        right.withColumnRenamed("cell", "other_cell"),
        grid,
        search_box,
        on,
        "other_cell",
    )
    return joined.filter(boxes.near(F.col("box"), F.col("other_box"), search_distance))


def join_within_distance(
    left: DataFrame,
    right: DataFrame,
    grid: CellGrid,
    on: Sequence[str] = (),
    distance: float = 0.0,
) -> DataFrame:
    """Return pairs of pieces at most ``distance`` apart. A distance of 0 matches pieces that overlap or touch."""
    return find_candidate_pairs(left, right, grid, on, distance).filter(
        geo.within("geometry", "other_geometry", distance)
    )


def total_overlap_area() -> Column:
    """Return an aggregate expression for the intersection area of joined pairs, which is 0 if they only touch."""
    same_cell = F.col("cell") == F.col("other_cell")
    return geo.area_or_zero(
        F.sum(F.when(same_cell, geo.shared_area("geometry", "other_geometry")))
    )


def find_pairs_in_cells(left: DataFrame, right: DataFrame, grid: CellGrid) -> DataFrame:
    """Return pairs of pieces in the same cell whose bounding boxes intersect."""
    return _join_in_cells(left, right, grid, F.col("box")).filter(
        boxes.near(F.col("box"), F.col("other_box"))
    )


def compute_intersection_areas(
    left: DataFrame, right: DataFrame, grid: CellGrid, keys: Sequence[str]
) -> DataFrame:
    """Compute ``shared_area`` grouped by ``keys`` from both sides, excluding geometries that only touch."""
    return (
        find_pairs_in_cells(left, right, grid)
        .groupBy(*keys)
        .agg(F.sum(geo.shared_area("geometry", "other_geometry")).alias("shared_area"))
        .filter(F.col("shared_area") >= geo.MIN_AREA)
    )


def join_points_in_polygons(
    points: DataFrame,
    pieces: DataFrame,
    grid: CellGrid,
    on: Sequence[str] = (),
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """Join each point to the attributes of every polygon piece that contains it, including on the boundary."""
    point_box = boxes.of(F.col(x), F.col(y), F.col(x), F.col(y))
    search_box = boxes.expand(point_box, geo.CONTACT_TOLERANCE)
    probes = points.withColumn("cell", F.explode(grid.cells_under(search_box)))
    return (
        _join_in_cells(probes, pieces, grid, search_box, on)
        .filter(
            boxes.near(point_box, F.col("other_box"), geo.CONTACT_TOLERANCE)
            & geo.holds("other_geometry", x, y)
        )
        .drop("cell", "other_geometry", "other_box", "other_area")
    )


def _join_in_cells(
    left: DataFrame,
    right: DataFrame,
    grid: CellGrid,
    search_box: Column,
    on: Sequence[str] = (),
    cell_col: str = "cell",
) -> DataFrame:
    """Return a superset of the same-cell pairs where the left ``search_box`` intersects the right bounding box.

    Most cells are small enough to generate all pairs. Skewed cells use a sweep join instead.
    """
    renamed_right = right.withColumnsRenamed(
        {name: f"other_{name}" for name in ("geometry", "box", "area")}
    )
    join_keys = [*on, cell_col]
    if not grid.piles:
        return left.join(renamed_right, join_keys)
    (left, renamed_right), is_skewed = (
        checkpoint_all(left, renamed_right),
        grid.shares(cell_col) > 1,
    )
    sweep_boxes = boxes.expand(search_box, geo.CONTACT_TOLERANCE), F.col("other_box")
    skewed_pairs = sweep_join(
        left.filter(is_skewed), renamed_right.filter(is_skewed), join_keys, *sweep_boxes
    )
    return (
        left.filter(~is_skewed)
        .join(renamed_right.filter(~is_skewed), join_keys)
        .unionByName(skewed_pairs)
    )
