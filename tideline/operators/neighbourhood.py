"""Raster neighbourhood operators, computed on square tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.dates import month_index
from tideline.operators.components import (
    compute_component_labels,
    with_connected_component,
)
from tideline.runtime import checkpoint

# A node id packs the cell's month, offset column (22 bits) and offset row (22 bits), so ids sort by position.
_AXIS_BITS = 22
_AXIS_OFFSET = 1 << (_AXIS_BITS - 1)
_EAST, _NORTH = 1 << _AXIS_BITS, 1


def fill_gaps(
    readings: DataFrame, value_column: str, steps: int, tile_size: int = 96
) -> DataFrame:
    """Interpolate missing readings from the edges of each gap inward, one pixel per step.

    A gap is a pixel that has a reading in some month but is missing in another month for which its grid has data.
    Each step fills it with the mean of the available values among its four neighbours. Returns every
    gap with the ``step`` that filled it and its ``value``, both null if it remains unfilled.

    Values propagate at most ``steps`` pixels, so tiles with a halo of that width can be filled independently
    with exact results, and all steps share a single shuffle.
    """

    def explode_tile_indices(position: Column) -> Column:
        # Tiles start one halo width before pixel 0, so a grid's first rows and columns need only one tile.
        bounds = [
            F.floor((position + margin) / tile_size).cast("int")
            for margin in (0, 2 * steps)
        ]
        return F.explode(F.sequence(*bounds))

    tile_keys = ["grid_id", "tile_x", "tile_y"]
    tiled = (
        readings.filter(F.col("grid_id").isNotNull())
        .select(
            "grid_id", "month_start", "px", "py", F.col(value_column).alias("value")
        )
        .withColumn("tile_x", explode_tile_indices(F.col("px")))
        .withColumn("tile_y", explode_tile_indices(F.col("py")))
    )
    grid_months = tiled.select("grid_id", "month_start").distinct()
    tile_months = (
        tiled.select(*tile_keys)
        .distinct()
        .join(grid_months, "grid_id")
        .toDF(*tile_keys, "month_start")
    )

    def fill_group(key: tuple, pixels: pa.Table, calendar: pa.Table) -> pa.Table:
        return _fill_tile(
            [part.as_py() for part in key], pixels, calendar, steps, tile_size
        )

    schema = "grid_id long, month_start date, px int, py int, step int, value double"
    return (
        tiled.groupBy(*tile_keys)
        .cogroup(tile_months.groupBy(*tile_keys))
        .applyInArrow(fill_group, schema)
    )


def _fill_tile(
    key: list[int], pixels: pa.Table, calendar: pa.Table, steps: int, tile_size: int
) -> pa.Table:
    grid_id, tile_x, tile_y = key
    months = np.sort(calendar["month_start"].to_numpy())
    px = pixels["px"].to_numpy()
    py = pixels["py"].to_numpy()
    min_px, min_py = px.min(), py.min()
    indices = (
        np.searchsorted(months, pixels["month_start"].to_numpy()),
        px - min_px,
        py - min_py,
    )
    values = np.zeros((len(months), px.max() - min_px + 1, py.max() - min_py + 1))
    has_value = np.zeros(values.shape, bool)
    values[indices], has_value[indices] = pixels["value"].to_numpy(), True
    is_gap = has_value.any(axis=0) & ~has_value
    fill_step = np.zeros(values.shape, np.int32)
    for step in range(1, steps + 1):
        neighbour_counts = _neighbour_sum(has_value.astype(np.int8))
        is_fillable = is_gap & ~has_value & (neighbour_counts > 0)
        values[is_fillable] = (
            _neighbour_sum(values)[is_fillable] / neighbour_counts[is_fillable]
        )
        has_value[is_fillable], fill_step[is_fillable] = True, step
    month_idx, x, y = np.nonzero(is_gap)
    is_unfilled = ~has_value[is_gap]
    result = pa.table(
        {
            "grid_id": np.full(len(month_idx), grid_id, np.int64),
            "month_start": months[month_idx],
            "px": (x + min_px).astype(np.int32),
            "py": (y + min_py).astype(np.int32),
            "step": pa.array(fill_step[is_gap], mask=is_unfilled),
            "value": pa.array(values[is_gap], mask=is_unfilled),
        }
    )
    return result.filter(
        ((x + min_px + steps) // tile_size == tile_x)
        & ((y + min_py + steps) // tile_size == tile_y)
    )


def _neighbour_sum(stack: np.ndarray) -> np.ndarray:
    padded = np.pad(stack, ((0, 0), (1, 1), (1, 1)))
    return (
        padded[:, :-2, 1:-1]
        + padded[:, 2:, 1:-1]
        + padded[:, 1:-1, :-2]
        + padded[:, 1:-1, 2:]
    )


def connected_patches(
    cells: DataFrame, value_column: str, tile_size: int = 128
) -> DataFrame:
    """Group distinct cells (``cell_x``, ``cell_y``) into 4-connected patches for each month.

    A patch is identified by its cell with the smallest x, then y, and has ``n_cells`` and the ``mean`` and
    ``peak`` of its values. Tiles are labelled independently, so only the cells along tile borders
    enter the graph that merges patches across tiles.
    """
    x = F.col("cell_x").cast("long") + _AXIS_OFFSET
    y = F.col("cell_y").cast("long") + _AXIS_OFFSET
    node = (
        F.shiftleft(month_index("month_start").cast("long"), 2 * _AXIS_BITS)
        + x * _EAST
        + y
    )
    tiles = cells.groupBy(
        "month_start", F.floor(x / tile_size), F.floor(y / tile_size)
    ).agg(
        F.collect_list(
            F.struct(node.alias("node"), F.col(value_column).alias("value"))
        ).alias("cells")
    )
    labelled = checkpoint(
        tiles.select("cells").mapInArrow(
            _label_tiles, "node long, label long, value double"
        )
    )
    partial_stats = labelled.groupBy("label").agg(
        F.count("*").alias("n_cells"),
        F.sum("value").alias("total"),
        F.max("value").alias("peak"),
    )
    first_x, first_y = _position(F.col("component"))
    month = F.shiftright("component", 2 * _AXIS_BITS).cast("int")
    return (
        with_connected_component(
            partial_stats, "label", _find_cross_tile_edges(labelled, tile_size)
        )
        .groupBy("component")
        .agg(
            F.sum("n_cells").alias("n_cells"),
            F.sum("total").alias("total"),
            F.max("peak").alias("peak"),
        )
        .select(
            F.make_date(F.floor(month / 12), month % 12 + 1, F.lit(1)).alias(
                "month_start"
            ),
            (first_x - _AXIS_OFFSET).cast("int").alias("cell_x"),
            (first_y - _AXIS_OFFSET).cast("int").alias("cell_y"),
            "n_cells",
            (F.col("total") / F.col("n_cells")).alias("mean"),
            "peak",
        )
    )


def _position(node: Column) -> tuple[Column, Column]:
    return F.shiftright(node, _AXIS_BITS) % _EAST, node % _EAST


def _find_cross_tile_edges(labelled: DataFrame, tile_size: int) -> DataFrame:
    """Return the label pairs of cells that are adjacent across a tile border."""
    node = F.col("node")
    x, y = _position(node)
    adjacent = F.array(
        F.when((x + 1) % tile_size == 0, node + _EAST),
        F.when((y + 1) % tile_size == 0, node + _NORTH),
    )
    outgoing = labelled.select(
        F.explode(adjacent).alias("node"), F.col("label").alias("other_label")
    )
    incoming = labelled.filter((x % tile_size == 0) | (y % tile_size == 0))
    return incoming.join(outgoing, "node").select("label", "other_label")


def _label_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["cells"].flatten().sort(by="node")
        nodes = cells.field("node").to_numpy()
        neighbours = np.concatenate([nodes + _EAST, nodes + _NORTH])
        neighbour_idx = np.minimum(np.searchsorted(nodes, neighbours), len(nodes) - 1)
        matched_idx = np.flatnonzero(nodes[neighbour_idx] == neighbours)
        labels = compute_component_labels(
            len(nodes), matched_idx % len(nodes), neighbour_idx[matched_idx]
        )
        yield pa.record_batch(
            {"node": nodes, "label": nodes[labels], "value": cells.field("value")}
        )
