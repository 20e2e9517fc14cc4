"""Per-cell dissolve, clip and coverage operators for pieces cut by the same :class:`CellGrid`."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions import geometry as geo
from tideline.operators.cells import CellGrid
from tideline.operators.tables import join_null_safe
from tideline.runtime import (
    checkpoint,
    repartition_for_join,
    with_columns_evaluated_once,
)

MAX_PART_BYTES = 8 << 20
FAN_IN = 4


def dissolve(pieces: DataFrame, *keys: str, grid: CellGrid = CellGrid()) -> DataFrame:
    """Union pieces by key and cell so that overlaps count once. Skewed cells in ``grid`` use tree aggregation."""
    return with_box_and_area(
        _union_by_key(pieces.select(*keys, "cell", "geometry"), [*keys, "cell"], grid)
    )


def masks(pieces: DataFrame, grid: CellGrid, **members: Column) -> DataFrame:
    """Return one row per cell, with a mask column per keyword: the union of the pieces that match its condition."""
    mask_columns = [
        F.when(condition, F.col("geometry")).alias(name)
        for name, condition in members.items()
    ]
    return _union_by_key(pieces.select("cell", *mask_columns), ["cell"], grid)


def iter_union_levels(
    skewed: DataFrame, keys: Sequence[str], grid: CellGrid
) -> Iterator[DataFrame]:
    """Yield the partial unions of skewed cells at each tree level, grouped by ``keys`` and the salt column ``share``.

    All non-key columns are geometries. Rows are deduplicated, then hashed into their cell's salt buckets. Each
    later level merges at most ``FAN_IN`` buckets per union, as recorded in ``n_inputs``, until one bucket remains.
    """
    geometry_columns = [name for name in skewed.columns if name not in keys]
    aggregations = [
        F.count("*").alias("n_inputs"),
        *[geo.union_agg(name).alias(name) for name in geometry_columns],
    ]
    level = skewed.distinct().withColumn(
        "share", F.pmod(F.hash(*geometry_columns), grid.shares("cell"))
    )
    n_buckets = max(grid.piles)
    while True:
        yield (
            level := repartition_for_join(level, *keys, "share")
            .groupBy(*keys, "share")
            .agg(*aggregations)
        )
        if n_buckets == 1:
            return
        level = level.withColumn("share", F.expr(f"share div {FAN_IN}"))
        n_buckets = math.ceil(n_buckets / FAN_IN)


def _union_by_key(df: DataFrame, keys: Sequence[str], grid: CellGrid) -> DataFrame:
    unions = [
        geo.union_agg(name).alias(name) for name in df.columns if name not in keys
    ]
    if not grid.piles:
        return df.groupBy(*keys).agg(*unions)
    checkpointed = checkpoint(df)
    is_skewed = grid.shares("cell") > 1
    *_, merged = iter_union_levels(checkpointed.filter(is_skewed), keys, grid)
    return (
        checkpointed.filter(~is_skewed)
        .groupBy(*keys)
        .agg(*unions)
        .unionByName(checkpoint(merged.select(*df.columns)))
    )


def join_cell_masks(
    pieces: DataFrame, cell_masks: DataFrame, how: str = "left", on: Sequence[str] = ()
) -> DataFrame:
    """Join pieces to their cell's masks in a way that lets Spark split a skewed cell across tasks."""
    return join_null_safe(pieces, cell_masks, [*on, "cell"], how)


def clip(pieces: DataFrame, mask: DataFrame) -> DataFrame:
    """Clip pieces to a dissolved mask and add the mask's keys. Pieces outside the mask are dropped."""
    clip_mask = mask.drop("box", "area").withColumnRenamed("geometry", "_mask")
    return reshape(
        join_cell_masks(pieces, clip_mask, "inner"),
        geo.intersection("geometry", "_mask"),
    ).drop("_mask")


def erase(pieces: DataFrame, mask: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Subtract a mask from the pieces. The mask must be dissolved by the join keys ``on``."""
    erase_mask = mask.select(*on, "cell", F.col("geometry").alias("_mask"))
    return reshape(
        join_cell_masks(pieces, erase_mask, on=on), geo.difference("geometry", "_mask")
    ).drop("_mask")


def reshape(pieces: DataFrame, shape: Column) -> DataFrame:
    """Replace each piece's geometry with ``shape`` and drop the pieces left with no area."""
    return with_box_and_area(
        with_columns_evaluated_once(pieces, geometry=shape)
    ).filter(F.col("area") > 0)


def compute_covered_areas(
    pieces: DataFrame,
    cell_masks: DataFrame,
    keys: Sequence[str],
    area_fn: Callable[[Column], Column] = geo.area,
) -> DataFrame:
    """Compute the total ``area`` of each key's pieces, plus one column per mask with the area that it covers.

    Pieces with the same key must not overlap. ``cell_masks`` is the output of :func:`masks`.
    """
    geom = F.col("geometry")
    parts = {"area": geom} | {
        name: geo.intersection(geom, name)
        for name in cell_masks.columns
        if name != "cell"
    }
    return (
        join_cell_masks(pieces, cell_masks)
        .select(*keys, *[area_fn(part).alias(name) for name, part in parts.items()])
        .groupBy(*keys)
        .agg(*[geo.area_or_zero(F.sum(name)).alias(name) for name in parts])
    )


def assemble_features(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge materialized pieces into an output layer with one row per ``keys`` and ``part_no``.

    A feature's parts are numbered from 0 and do not overlap. Each part accumulates whole cells until it reaches
    ``MAX_PART_BYTES``, so row and task sizes do not grow with the feature. Feature-level metrics
    belong in a separate table.
    """
    feature_window = Window.partitionBy(*keys)
    preceding_bytes = F.sum("_bytes").over(
        feature_window.orderBy("cell").rangeBetween(Window.unboundedPreceding, -1)
    )
    overflow_parts = (
        pieces.select(*keys, "cell", F.length("geometry").alias("_bytes"))
        .select(
            *keys, "cell", F.floor(preceding_bytes / MAX_PART_BYTES).alias("_filled")
        )
        .filter(F.col("_filled") > 0)
        .select(
            *keys,
            "cell",
            F.dense_rank().over(feature_window.orderBy("_filled")).alias("part_no"),
        )
        .distinct()
    )
    numbered = join_null_safe(pieces, overflow_parts, [*keys, "cell"], "left").fillna(
        {"part_no": 0}
    )
    return numbered.groupBy(*keys, "part_no").agg(
        geo.union_agg("geometry").alias("geometry")
    )


def with_box_and_area(df: DataFrame) -> DataFrame:
    """Derive ``box`` and ``area`` from the geometry. Catalyst prunes either column if it is unused downstream."""
    return df.withColumns(
        {"box": geo.shape_stats("geometry").box, "area": geo.area("geometry")}
    )
