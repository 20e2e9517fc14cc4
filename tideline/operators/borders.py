"""Line and point intersections between geometries and a mask, outside their overlapping area.

Splitting a diagonal edge introduces rounding, after which two geometries no longer share it exactly, so this
module uses unsplit edges. Each cell emits *events* at the points it owns, where a mask geometry starts or stops
covering or adjoining an edge. Running sums along each edge then give its state between events.
Results are independent of the grid, and no task compares whole geometries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions import boxes
from tideline.functions import geometry as geo
from tideline.functions.jvm import call
from tideline.operators.cells import CellGrid
from tideline.operators.spatial_join import find_pairs_in_cells, join_points_in_polygons
from tideline.runtime import checkpoint

_EDGE_COLUMNS = ["x0", "y0", "x1", "y1"]


def find_boundary_contacts(
    layer: DataFrame,
    id_column: str,
    mask: DataFrame,
    mask_pieces: DataFrame,
    grid: CellGrid,
) -> DataFrame:
    """Find where the mask only adjoins or touches each geometry, as segments from ``x``, ``y`` to ``end_x``, ``end_y``.

    A *border* is a boundary segment that a mask geometry adjoins and none covers. A *touch point* is a
    zero-length segment that lies on neither a border nor the overlapping area. Results are deduplicated.
    Mask geometries must be valid and keyed by ``site``; ``mask_pieces`` holds them split by the grid.
    """
    layer_outlines = grid.outlines(layer.select(id_column, "geometry"))
    mask_outlines = grid.outlines(mask.select("site", "geometry"))
    event_columns = F.inline(call("geom_outline_events", "geometry", "other_geometry"))
    events = checkpoint(
        find_pairs_in_cells(layer_outlines, mask_outlines, grid).select(
            id_column, "site", event_columns
        )
    )
    edge_key = [id_column, *_EDGE_COLUMNS]
    edges = checkpoint(
        events.filter((F.col("adjoining") > 0) | F.col("touch"))
        .select(*edge_key)
        .distinct()
    )
    starts = edges.withColumns(
        {"x": F.col("x0"), "y": F.col("y0"), "vertex": F.lit(True)}
    )
    initial_coverage = starts.join(
        _count_enclosing_masks(starts, events, mask, mask_pieces, grid), ["x", "y"]
    )
    deltas = events.join(edges, edge_key, "left_semi").unionByName(
        initial_coverage, allowMissingColumns=True
    )

    event_points = deltas.groupBy(
        *edge_key, _position_along_edge().alias("progress")
    ).agg(
        F.max(F.struct("vertex", "x", "y")).alias("point"),
        F.bool_and("touch").alias("touch"),
        *[F.zeroifnull(F.sum(name)).alias(name) for name in ("covering", "adjoining")],
    )
    edge_window = Window.partitionBy(*edge_key).orderBy("progress")
    is_uncovered = F.sum("covering").over(edge_window) == 0
    n_adjoining = F.sum("adjoining").over(edge_window)
    is_isolated_touch = (
        F.col("touch") & (F.col("covering") == 0) & (F.col("adjoining") == 0)
    )
    end = F.when(
        is_uncovered & (n_adjoining > 0), F.lead("point").over(edge_window)
    ).when(is_uncovered & is_isolated_touch, F.col("point"))
    return (
        event_points.withColumn("end", end)
        .filter(F.col("end").isNotNull())
        .select(
            id_column,
            "point.x",
            "point.y",
            F.col("end.x").alias("end_x"),
            F.col("end.y").alias("end_y"),
        )
        .distinct()
    )


def contacts_to_pieces(
    segments: DataFrame, id_column: str, grid: CellGrid
) -> DataFrame:
    """Aggregate :func:`find_boundary_contacts` output into a MultiLineString and a MultiPoint per geometry and cell.

    These have ``dimension`` 1 and 0 respectively. Segments are never split: each is assigned to the cell
    that owns its start point. Adds ``box``, ``length`` and ``n_points``.
    """
    x, y, end_x, end_y = map(F.col, ("x", "y", "end_x", "end_y"))
    is_point = (x == end_x) & (y == end_y)
    extent = boxes.of(
        F.least(x, end_x), F.least(y, end_y), F.greatest(x, end_x), F.greatest(y, end_y)
    )
    cell = grid.cells_under(boxes.of(x, y, x, y))[0]
    return segments.groupBy(
        id_column, (~is_point).cast("int").alias("dimension"), cell.alias("cell")
    ).agg(
        geo.from_segments(
            F.flatten(F.sort_array(F.collect_list(F.array(x, y, end_x, end_y))))
        ).alias("geometry"),
        boxes.envelope_agg(extent).alias("box"),
        F.sum(F.hypot(end_x - x, end_y - y)).alias("length"),
        F.count_if(is_point).alias("n_points"),
    )


def _position_along_edge() -> Column:
    """Return an event's position along the dominant axis of its edge. The value is exact for a vertex."""
    dx = F.col("x1") - F.col("x0")
    dy = F.col("y1") - F.col("y0")
    return F.when(F.abs(dx) >= F.abs(dy), F.col("x") * F.signum(dx)).otherwise(
        F.col("y") * F.signum(dy)
    )


def _count_enclosing_masks(
    points: DataFrame,
    events: DataFrame,
    mask: DataFrame,
    mask_pieces: DataFrame,
    grid: CellGrid,
) -> DataFrame:
    """Count the mask geometries that strictly contain each point, as ``covering``.

    The pieces are subject to rounding, so they only supply candidates, which are checked against the unsplit geometries.
    """
    candidates = (
        join_points_in_polygons(points.select("x", "y").distinct(), mask_pieces, grid)
        .select("x", "y", "site")
        .distinct()
    )
    off_boundary = candidates.join(
        events.filter(F.col("touch").isNotNull()), ["x", "y", "site"], "left_anti"
    )
    contained = off_boundary.join(mask, "site").filter(
        geo.contains_point("geometry", "x", "y")
    )
    return contained.groupBy("x", "y").agg(F.count("*").alias("covering"))
