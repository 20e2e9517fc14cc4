"""Operators on whole layers: tables with a WKB ``geometry`` column and any attributes."""

from __future__ import annotations

import struct
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions import geometry as geo
from tideline.operators import borders, overlay
from tideline.operators.cells import CellGrid
from tideline.operators.spatial_join import join_within_distance
from tideline.operators.tables import join_null_safe
from tideline.runtime import checkpoint, columns_except, with_columns_evaluated_once

MAX_TASK_BYTES = 2 << 20

# WKB headers for Point, LineString, MultiPoint and MultiLineString, in both byte orders.
_POINT_AND_LINE_PREFIXES = [
    struct.pack(f"{order}BI", order == "<", wkb_type)
    for order in "<>"
    for wkb_type in (1, 2, 4, 5)
]


def repair_geometries(layer: DataFrame) -> DataFrame:
    """Repair invalid geometries and leave the rest byte-identical. ``state`` records each one's original state."""
    geometry = F.col("geometry")
    validated = with_columns_evaluated_once(layer, state=geo.state(geometry))
    return validated.withColumn(
        "geometry",
        F.when(F.col("state") == "invalid", geo.repair(geometry)).otherwise(geometry),
    )


def repair_and_filter_polygons(
    layer: DataFrame, area_column: str = "area"
) -> DataFrame:
    """Repair geometries, add their area, and keep the rows where it is at least ``geo.MIN_AREA``."""
    repaired = with_columns_evaluated_once(layer, geometry=geo.repair("geometry"))
    return with_columns_evaluated_once(
        repaired, **{area_column: geo.area("geometry")}
    ).filter(F.col(area_column) >= geo.MIN_AREA)


def explode_polygons(layer: DataFrame) -> DataFrame:
    """Return one row per stored polygon, indexed by ``polygon_no``. Null and empty geometries are dropped."""
    polygons = F.posexplode(geo.polygons("geometry")).alias("polygon_no", "geometry")
    return layer.select(*columns_except(layer, "geometry"), polygons)


def simplify(layer: DataFrame, tolerance: float, max_coords: int = 0) -> DataFrame:
    """Simplify geometries with more than ``max_coords`` outer-ring coordinates and leave the rest unchanged.

    Adds ``coords_before``, ``simplified``, ``coords_after`` and ``resisted``. The last flags geometries that
    exceed the limit but could not be simplified, and so are unchanged.
    """
    is_oversized = F.col("coords_before") > max_coords
    is_simplified = F.col("_thinned").isNotNull()
    with_counts = with_columns_evaluated_once(
        layer, coords_before=geo.count_outer_coords("geometry")
    )
    with_simplified = with_columns_evaluated_once(
        with_counts, _thinned=F.when(is_oversized, geo.simplify("geometry", tolerance))
    )
    geometry = F.coalesce("_thinned", "geometry")
    status_columns = {
        "simplified": is_simplified,
        "coords_after": geo.count_outer_coords(geometry),
        "resisted": is_oversized & ~is_simplified,
    }
    return with_simplified.withColumns({"geometry": geometry, **status_columns}).drop(
        "_thinned"
    )


def geometry_key() -> Column:
    """Return a SHA-256 key that identifies byte-identical geometries."""
    return F.unhex(F.sha2("geometry", 256)).alias("shape_key")


def deduplicate_geometries(
    layer: DataFrame, id_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group of exact duplicates, with its minimum id, ``n_copies``, ``shape_key`` and geometry.

    Joining these instead of the original rows prevents join fan-out from duplicates.
    """
    return (
        layer.filter(F.col("geometry").isNotNull())
        .groupBy(*by, "geometry")
        .agg(F.min(id_column).alias(id_column), F.count("*").alias("n_copies"))
        .withColumn("shape_key", geometry_key())
    )


def dissolve(
    layer: DataFrame, by: Sequence[str], max_task_bytes: int = MAX_TASK_BYTES
) -> DataFrame:
    """Union each key's repaired geometries into one feature, which is null if they are all null.

    The output layout matches :func:`overlay.assemble_features`. A key with more than ``max_task_bytes``
    of geometry is unioned cell by cell, across multiple tasks.
    """
    geometries = layer.select(*by, "geometry")
    key_sizes = geometries.groupBy(*by).agg(F.sum(F.length("geometry")).alias("_bytes"))
    large_keys = checkpoint(key_sizes.filter(F.col("_bytes") > max_task_bytes))

    def dissolve_to_single_part(df: DataFrame) -> DataFrame:
        dissolved = df.groupBy(*by).agg(
            geo.union_agg(geo.repair("geometry")).alias("geometry")
        )
        return dissolved.select(*by, F.lit(0).alias("part_no"), "geometry")

    if large_keys.isEmpty():
        return dissolve_to_single_part(geometries)
    large_groups, small_groups = (
        join_null_safe(geometries, large_keys, by, how)
        for how in ("left_semi", "left_anti")
    )
    grid = CellGrid.fit(large_groups)
    parts = overlay.assemble_features(
        checkpoint(overlay.dissolve(grid.cut(large_groups), *by, grid=grid)), by
    )
    # A key whose geometries have no area produces no pieces, but must still appear as a feature.
    large_features = join_null_safe(large_keys.select(*by), parts, by, "left").fillna(
        {"part_no": 0}
    )
    return dissolve_to_single_part(small_groups).unionByName(
        large_features.withColumn("geometry", F.coalesce("geometry", geo.empty()))
    )


def clip(
    layer: DataFrame,
    id_column: str,
    mask: DataFrame,
    polygons_only: bool = False,
    grid: CellGrid | None = None,
) -> DataFrame:
    """Intersect each geometry with the union of a mask, returning pieces labelled by ``dimension``.

    Pieces of dimension 2 have an ``area``. Unless ``polygons_only``, the result also includes borders, with
    ``length``, and touch points, with ``n_points`` (see :mod:`tideline.operators.borders`). No two pieces overlap.
    """
    distinct_mask = mask.select("geometry").distinct()
    grid = grid or CellGrid.fit(layer, mask)
    repaired_mask = checkpoint(
        distinct_mask.select(
            geometry_key().alias("site"), geo.repair("geometry").alias("geometry")
        )
    )
    mask_pieces = checkpoint(grid.cut(repaired_mask, valid=True))
    clipped = overlay.clip(
        grid.cut(layer.select(id_column, "geometry")),
        overlay.dissolve(mask_pieces, grid=grid),
    )
    polygon_pieces = clipped.withColumn("dimension", F.lit(2))
    if polygons_only:
        return polygon_pieces
    contacts = borders.find_boundary_contacts(
        layer, id_column, repaired_mask, mask_pieces, grid
    )
    return polygon_pieces.unionByName(
        borders.contacts_to_pieces(contacts, id_column, grid), allowMissingColumns=True
    )


def dissolve_to_patches(pieces: DataFrame, grid: CellGrid, *keys: str) -> DataFrame:
    """Dissolve by key and cell, returning each resulting polygon as a piece with its own bounding box."""
    return overlay.with_box_and_area(
        explode_polygons(overlay.dissolve(pieces, *keys, grid=grid))
    ).drop("polygon_no")


def feature_areas(
    layer: DataFrame, by: Sequence[str], area_column: str = "area"
) -> DataFrame:
    """Return the planar area per key of a dissolved layer, summed over all parts of each feature."""
    return layer.groupBy(*by).agg(
        geo.area_or_zero(F.sum(geo.area("geometry"))).alias(area_column)
    )


def spatial_semi_join(
    layer: DataFrame,
    id_column: str,
    other_layer: DataFrame,
    on: Sequence[str] = (),
    polygons_only: bool = True,
) -> DataFrame:
    """Return the unmodified rows that overlap or touch a polygon in ``other_layer`` with matching ``on`` keys.

    Unless ``polygons_only``, the layer's lines and points can also match.
    """
    geometries = layer.select(id_column, *on, "geometry")
    is_point_or_line = F.substring("geometry", 1, 5).isin(*_POINT_AND_LINE_PREFIXES)
    polygons = geometries if polygons_only else geometries.filter(~is_point_or_line)
    grid = CellGrid.fit(polygons, other_layer)
    patches = checkpoint(
        dissolve_to_patches(grid.cut(other_layer.select(*on, "geometry")), grid, *on)
    )
    pieces = grid.cut(polygons)
    if not polygons_only:
        points_and_lines = with_columns_evaluated_once(
            geometries.filter(is_point_or_line), box=geo.shape_stats("geometry").box
        ).filter(F.col("box").isNotNull())
        pieces = pieces.unionByName(points_and_lines, allowMissingColumns=True)
    return layer.join(
        join_within_distance(pieces, patches, grid, on).select(id_column),
        id_column,
        "left_semi",
    )
