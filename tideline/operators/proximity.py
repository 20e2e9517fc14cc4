"""Distance operators: single-linkage clustering and nearest-neighbour search."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions import boxes
from tideline.functions import geometry as geo
from tideline.operators.cells import CellGrid
from tideline.operators.components import with_connected_component
from tideline.operators.spatial_join import find_candidate_pairs
from tideline.runtime import (
    broadcast_if_small,
    checkpoint,
    checkpoint_all,
    repartition_for_join,
    with_columns_evaluated_once,
)

MAX_CELL_PIECES = 512

# Block side length in degrees at each level of the nearest-neighbour search hierarchy.
_BLOCK_SIZES = tuple(512 / 8**level for level in range(9))
_MAX_BLOCK_PIECES = 32
_DISTANCE_DECIMALS = 9
_TIE_MARGIN = 2 * 10.0**-_DISTANCE_DECIMALS
_PIECE_SUMMARY_COLUMNS = ("piece", "box", "anchor")


def cluster_by_distance(
    layer: DataFrame,
    id_column: str,
    distance: float,
    by: Sequence[str] = (),
    max_cell_pieces: int = MAX_CELL_PIECES,
) -> DataFrame:
    """Cluster geometries within each ``by`` group, transitively linking those at most ``distance`` apart.

    Returns the id of every geometry with non-zero area and its ``cluster``, the smallest id in that cluster.
    Geometries are compared within cells a few times wider than ``distance``. Cells with more than
    ``max_cell_pieces`` pieces are condensed first, which avoids all-pairs comparison without changing the result.
    """
    if distance <= 0:
        raise ValueError("the link distance must be positive")
    grid = CellGrid(max(2.0 ** math.ceil(math.log2(8 * distance)), 1 / 16))
    pieces = checkpoint(
        grid.cut(layer.select(*by, F.col(id_column).alias("node"), "geometry"))
    )
    dense_cells = checkpoint(
        pieces.groupBy(*by, "cell").count().filter(F.col("count") > max_cell_pieces)
    )
    if dense_cells.isEmpty():
        edges = _find_proximity_edges(pieces, grid, by, distance)
    else:
        dense_cells = broadcast_if_small(dense_cells)
        condensed, inner_edges = _condense_dense_cells(
            pieces.join(dense_cells, [*by, "cell"], "left_semi"), by, distance
        )
        sparse_pieces = pieces.join(dense_cells, [*by, "cell"], "left_anti").drop(
            "area"
        )
        edges = _find_proximity_edges(
            sparse_pieces.unionByName(condensed), grid, by, distance
        ).union(inner_edges)
    return with_connected_component(
        pieces.select(F.col("node").alias(id_column)).distinct(),
        id_column,
        edges,
        "cluster",
    )


def _find_proximity_edges(
    pieces: DataFrame, grid: CellGrid, by: Sequence[str], distance: float
) -> DataFrame:
    pairs = find_candidate_pairs(
        pieces, pieces.withColumnRenamed("node", "other_node"), grid, by, distance
    )
    is_edge = (F.col("node") < F.col("other_node")) & geo.within(
        "geometry", "other_geometry", distance
    )
    return pairs.filter(is_edge).select("node", "other_node")


def _condense_dense_cells(
    pieces: DataFrame, by: Sequence[str], distance: float
) -> tuple[DataFrame, DataFrame]:
    """Dissolve dense cells into one piece per subcell, and build edges from each geometry to its subcells.

    A subcell's diagonal is at most ``distance``, so all geometries in it belong to the same cluster.
    """
    subgrid = CellGrid(2.0 ** math.floor(math.log2(distance / math.sqrt(2))))
    fragments = checkpoint(subgrid.cut(pieces.withColumnRenamed("cell", "home")))
    subcell_keys = [*by, "home", "cell"]
    dissolved = checkpoint(
        fragments.groupBy(*subcell_keys).agg(
            F.min("node").alias("node"), geo.union_agg("geometry").alias("geometry")
        )
    )
    edges = fragments.join(
        dissolved.select(*subcell_keys, F.col("node").alias("other_node")), subcell_keys
    )
    condensed = dissolved.select(*by, "node", F.col("home").alias("cell"), "geometry")
    return with_columns_evaluated_once(
        condensed, box=geo.shape_stats("geometry").box
    ), edges.select("node", "other_node")


def nearest(
    sources: DataFrame, source_id: str, targets: DataFrame, target_id: str
) -> DataFrame:
    """Find the nearest target, at any distance, for each source with non-zero area.

    Targets are indexed in a hierarchy of blocks. At each level, a source prunes the blocks whose bounding box is
    farther away than a known point on a target, so few exact distances need computing.
    The search shuffles only boxes and points; geometries are joined back for the remaining candidates.

    Returns both ids and the ``distance``. Distances are compared to nine decimals, with ties broken by the
    smallest target id. If there are no targets, the target id and distance are null.
    """
    source_pieces, target_pieces = checkpoint_all(
        _build_anchored_pieces(sources, source_id),
        _build_anchored_pieces(targets, target_id),
    )
    target_pieces = target_pieces.select(
        target_id,
        *[
            F.col(name).alias(f"other_{name}")
            for name in ("geometry", *_PIECE_SUMMARY_COLUMNS)
        ],
    )
    root_blocks = F.array(
        *[
            _encode_block_id(F.lit(x), F.lit(y), _BLOCK_SIZES[0])
            for x, y in product((-1.0, 1.0), repeat=2)
        ]
    )
    frontier = repartition_for_join(
        source_pieces.select(source_id, *_PIECE_SUMMARY_COLUMNS), source_id
    ).withColumn("block", F.explode(root_blocks))
    x, y = boxes.centre(F.col("other_box"))
    sizes = _select_block_sizes(target_pieces, x, y)
    for parent_size, child_size in pairwise(sizes):
        blocks = target_pieces.groupBy(
            _encode_block_id(x, y, parent_size).alias("block"),
            _encode_block_id(x, y, child_size).alias("child"),
        ).agg(
            boxes.envelope_agg(F.col("other_box")).alias("other_box"),
            F.min("other_anchor").alias("other_anchor"),
        )
        # Coarse levels are safe to broadcast: there are only 64,800 one-degree blocks, regardless of target count.
        expanded = (
            frontier.join(F.broadcast(blocks), "block")
            if child_size >= 1
            else _expand_frontier(frontier, blocks)
        )
        frontier = _prune_by_distance_bound(expanded, source_id).select(
            source_id, *_PIECE_SUMMARY_COLUMNS, F.col("child").alias("block")
        )
    leaves = target_pieces.select(
        *[f"other_{name}" for name in _PIECE_SUMMARY_COLUMNS],
        _encode_block_id(x, y, sizes[-1]).alias("block"),
    )
    candidates = (
        _prune_by_distance_bound(frontier.join(leaves, "block"), source_id)
        .select("piece", "other_piece")
        .join(source_pieces.select(source_id, "piece", "geometry"), "piece")
        .join(
            target_pieces.select(target_id, "other_piece", "other_geometry"),
            "other_piece",
        )
    )
    distances = with_columns_evaluated_once(
        candidates, distance=geo.distance("geometry", "other_geometry")
    )
    best_match = F.min(
        F.struct(F.round("distance", _DISTANCE_DECIMALS), target_id, "distance")
    ).alias("best")
    matches = (
        distances.groupBy(source_id)
        .agg(best_match)
        .select(source_id, f"best.{target_id}", "best.distance")
    )
    return source_pieces.select(source_id).distinct().join(matches, source_id, "left")


def _build_anchored_pieces(layer: DataFrame, id_column: str) -> DataFrame:
    """Cut a layer into pieces, each with an interior point and an id. Ids are stable only once materialized."""
    pieces = CellGrid().cut(layer.select(id_column, "geometry"))
    return pieces.withColumns(
        {
            "anchor": geo.interior_point("geometry"),
            "piece": F.monotonically_increasing_id(),
        }
    )


def _select_block_sizes(pieces: DataFrame, x: Column, y: Column) -> tuple[float, ...]:
    """Return block sizes down to the first level whose maximum piece count is small enough or no finer level lowers."""
    blocks = F.posexplode(
        F.array(*[_encode_block_id(x, y, size) for size in _BLOCK_SIZES])
    ).alias("level", "block")
    max_counts = dict(
        pieces.select(blocks)
        .groupBy("level", "block")
        .count()
        .groupBy("level")
        .max("count")
        .collect()
    )
    threshold = max(_MAX_BLOCK_PIECES, min(max_counts.values(), default=0))
    return _BLOCK_SIZES[
        : 1
        + min(
            (level for level, count in max_counts.items() if count <= threshold),
            default=0,
        )
    ]


def _encode_block_id(x: Column, y: Column, size: float) -> Column:
    return F.shiftleft(F.floor(x / size), 32) + F.floor(y / size)


def _expand_frontier(frontier: DataFrame, blocks: DataFrame) -> DataFrame:
    """Expand blocks into their children. Each has at most 64, joined as one array and pruned before exploding."""
    children = blocks.groupBy("block").agg(
        F.collect_list(F.struct("child", "other_box", "other_anchor")).alias("_all")
    )
    upper_bound = F.array_min(
        F.transform("_all", lambda child: _distance_from_anchor(child.other_anchor))
    )
    candidates = F.filter(
        "_all",
        lambda child: boxes.distance(F.col("box"), child.other_box) <= F.col("_bound"),
    )
    bounded = with_columns_evaluated_once(
        frontier.join(children, "block"), _bound=upper_bound + _TIE_MARGIN
    )
    return bounded.select(*frontier.columns, F.inline(candidates))


def _distance_from_anchor(point: Column) -> Column:
    anchor = F.col("anchor")
    return F.hypot(anchor.x - point.x, anchor.y - point.y)


def _prune_by_distance_bound(candidates: DataFrame, source_id: str) -> DataFrame:
    upper_bound = F.min(_distance_from_anchor(F.col("other_anchor"))).over(
        Window.partitionBy(source_id)
    )
    bounded = candidates.withColumn("_bound", upper_bound + _TIE_MARGIN)
    return bounded.filter(
        boxes.distance(F.col("box"), F.col("other_box")) <= F.col("_bound")
    )
