"""Candidate pair generation for texts that land in the same oversized LSH buckets because they share a template.

These texts match on most hashes without being near-duplicates, so comparing all pairs in a bucket would take
quadratic time. Overlapping oversized buckets form a *crowd*. Its *core* is the set of shingles found in most of
its texts, and a text's *residual* is the symmetric difference between its shingles and the core. Two texts differ
exactly where their residuals do, so LSH banding is rerun on the residuals, using the lower similarity threshold
that a match implies for them and a band width that grows with the size of the crowd.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import (
    groups,
    counts_to_offsets,
    segment_ids,
    iter_key_runs,
    with_arrow_columns,
)
from tideline.llm.minhash import SimilarityCriterion
from tideline.llm.words import generate_hash_constants, mix64, factorize_keys
from tideline.operators.components import (
    compute_component_labels,
    with_connected_component,
)
from tideline.operators.tables import join_null_safe
from tideline.runtime import checkpoint

MIN_SIMILARITY = 0.2
"""Minimum residual similarity bound. Texts closer to the core have a bound so weak that LSH would need thousands of bands."""

# Expected factor by which each additional hash in a band reduces the bucket size.
_SPLIT_PER_HASH = 8
# When sizing blocks, a residual counts as one extra node per this many shingles.
_SHINGLES_PER_NODE = 256
_MAX_ENTRIES_PER_BATCH = 1 << 21


def compute_residuals(
    members_df: DataFrame, texts_df: DataFrame, criterion: SimilarityCriterion
) -> DataFrame:
    """Compute ``crowd`` and ``residual`` for members of oversized buckets, dropping those too close to the core.

    Buckets that share a node belong to the same crowd. If two texts match, the similarity of their residuals
    is at least the smaller of their two ``similarity`` values.
    """
    min_nodes_df = members_df.groupBy("bucket").agg(F.min("node").alias("first"))
    edges_df = join_null_safe(members_df, min_nodes_df, ["bucket"]).select(
        "first", "node"
    )
    nodes_df = with_connected_component(
        members_df.select("node", "label", "n_shingles").distinct(),
        "node",
        edges_df,
        "crowd",
    )
    shingled_df = with_arrow_columns(
        nodes_df.join(texts_df, "node"),
        F.col("text"),
        criterion.shingles,
        "shingles array<long>",
    )
    shingle_sets_df = checkpoint(shingled_df.drop("text"))

    doc_freq_df = (
        shingle_sets_df.select("crowd", F.explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    crowd_sizes_df = shingle_sets_df.groupBy("crowd").agg(F.count("*").alias("n_nodes"))
    core_shingles_df = join_null_safe(
        doc_freq_df.filter("count > 1"), crowd_sizes_df, ["crowd"]
    ).filter("2 * count > n_nodes")
    # The collected list is bounded: a core has fewer than twice the crowd's mean number of shingles per text.
    cores_df = core_shingles_df.groupBy("crowd").agg(
        F.collect_list("shingle").alias("core")
    )
    symmetric_diff = F.concat(
        F.array_except("shingles", "core"), F.array_except("core", "shingles")
    )
    residual = F.transform(symmetric_diff, lambda shingle: F.hash(shingle))
    residuals_df = checkpoint(
        join_null_safe(shingle_sets_df, cores_df, ["crowd"]).select(
            *nodes_df.columns, residual.alias("residual")
        )
    )

    # The number of shingles in which two matching texts differ is at most the sum of their slacks.
    slack = F.col("n_shingles") * float(
        (1 - criterion.threshold) / (1 + criterion.threshold)
    )
    similarity = (F.size("residual") - slack) / (F.size("residual") + slack)
    return residuals_df.withColumn("similarity", similarity).filter(
        F.col("similarity") >= MIN_SIMILARITY
    )


def find_similar_pairs(
    residuals_df: DataFrame, criterion: SimilarityCriterion, block_nodes: int
) -> DataFrame:
    """Return enough node pairs (``a``, ``b``) to connect all labels that are linked by matches within a crowd.

    The input is the output of :func:`compute_residuals`. Banding misses a match with at most the criterion's
    miss probability. Each tile emits fewer pairs than twice its row count.
    """
    sorted_tiles_df = (
        tiles(residuals_df, criterion, block_nodes)
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return sorted_tiles_df.mapInArrow(
        partial(_compare_tiles, criterion), "a long, b long"
    )


def tiles(
    residuals_df: DataFrame, criterion: SimilarityCriterion, block_nodes: int
) -> DataFrame:
    """Split the residual LSH buckets into blocks, and assign a ``tile`` to each block and each block pair in a bucket.

    ``side`` is 0 in a single-block tile, and -1 or 1 otherwise.
    """
    band_width = F.greatest(
        F.ceil(F.log(float(_SPLIT_PER_HASH), F.count("*") / block_nodes)), F.lit(2)
    )
    n_bands = F.ceil(
        math.log(criterion.miss_probability)
        / F.log1p(-F.pow(F.min("similarity"), band_width))
    )
    band_params_df = residuals_df.groupBy("crowd").agg(
        band_width.alias("width"), n_bands.alias("n_bands")
    )
    load = F.least(
        1 + F.floor(F.size("residual") / _SHINGLES_PER_NODE), F.lit(block_nodes)
    )
    banding_input_df = join_null_safe(
        residuals_df, band_params_df, ["crowd"]
    ).withColumn("load", load)
    members_df = checkpoint(
        banding_input_df.mapInArrow(
            _compute_band_hashes, "node long, label long, load long, bucket long"
        )
    )

    n_blocks = F.ceil(F.sum("load") / block_nodes)
    has_multiple_labels = F.min("label") != F.max("label")
    buckets_df = (
        members_df.groupBy("bucket")
        .agg(F.when(has_multiple_labels, n_blocks).alias("n_blocks"))
        .dropna()
    )
    block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    assignments_df = join_null_safe(members_df, buckets_df, ["bucket"]).withColumn(
        "facing", block_ids
    )
    node_block = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    other_block = F.col("facing")
    tile = F.xxhash64(
        "bucket", F.least(node_block, other_block), F.greatest(node_block, other_block)
    )
    assignments_df = assignments_df.select(
        "node",
        tile.alias("tile"),
        F.signum(node_block - other_block).cast("byte").alias("side"),
    )
    return assignments_df.join(
        residuals_df.select("node", "label", "n_shingles", "residual"), "node"
    )


def _compute_band_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        crowd_ids, band_widths, n_bands = (
            batch[name].to_numpy() for name in ("crowd", "width", "n_bands")
        )
        shingle_hashes = mix64(
            batch["residual"].flatten().to_numpy().astype(np.uint64)
        ) | np.uint64(1)
        starts = counts_to_offsets(pc.list_value_length(batch["residual"]).to_numpy())[
            :-1
        ]
        for band in range(n_bands.max()):
            bucket_keys = crowd_ids.view(np.uint64)
            for hash_index, multiplier in enumerate(
                generate_hash_constants(int(band_widths.max()), seed=band)
                | np.uint64(1)
            ):
                bucket_keys = np.where(
                    hash_index < band_widths,
                    mix64(
                        bucket_keys
                        + np.minimum.reduceat(shingle_hashes * multiplier, starts)
                    ),
                    bucket_keys,
                )
            members = batch.select(["node", "label", "load"]).append_column(
                "bucket", pa.array(bucket_keys.view(np.int64))
            )
            yield members.filter(band < n_bands)


def _compare_tiles(
    criterion: SimilarityCriterion, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches, "tile"):
        nodes, labels, sides, n_shingles = (
            batch[name].to_numpy() for name in ("node", "label", "side", "n_shingles")
        )
        sizes = pc.list_value_length(batch["residual"]).to_numpy()
        shingles = batch["residual"].flatten().to_numpy()
        offsets = counts_to_offsets(sizes)
        pairs = [np.empty((0, 2), int)]
        for start, end in iter_key_runs(batch["tile"].to_numpy()):
            tile_rows = slice(start, end)
            overlaps = _pairwise_overlap_counts(
                shingles[offsets[start] : offsets[end]], sizes[tile_rows]
            )
            n_differing = sizes[tile_rows, None] + sizes[tile_rows] - 2 * overlaps
            n_total = n_shingles[tile_rows, None] + n_shingles[tile_rows]
            is_match = criterion.reached_by(
                n_total - n_differing, n_total + n_differing
            ) & (sides[tile_rows, None] == -sides[tile_rows])
            left, right = np.nonzero(
                is_match & (labels[tile_rows, None] < labels[tile_rows])
            )
            if len(left):
                pairs += [
                    nodes[tile_rows][edges]
                    for edges in _spanning_pairs(
                        factorize_keys(labels[tile_rows]), left, right
                    )
                ]
        yield pa.record_batch(list(np.concatenate(pairs).T), ["a", "b"])


def _pairwise_overlap_counts(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the equal value pairs between every two lists, given their flattened values and their sizes."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = segment_ids(sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = np.count_nonzero(counts > 1)
    chunk_size = max(1, min(n_columns, _MAX_ENTRIES_PER_BATCH // len(sizes)))
    for start in range(0, n_columns, chunk_size):
        in_chunk = (start <= columns) & (columns < start + chunk_size)
        entries = np.bincount(
            rows[in_chunk] * chunk_size + columns[in_chunk] - start,
            minlength=len(sizes) * chunk_size,
        )
        matrix = entries.astype(np.float32).reshape(len(sizes), chunk_size)
        overlaps += (matrix @ matrix.T).astype(np.int64)
    return overlaps


def _spanning_pairs(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a small subset of the row pairs that preserves label connectivity. Each component picks one edge per round."""
    while len(left):
        _, first_indices = np.unique(
            labels[np.concatenate([left, right])], return_index=True
        )
        selected = np.unique(first_indices % len(left))
        yield np.column_stack([left[selected], right[selected]])
        labels = compute_component_labels(
            len(labels), labels[left[selected]], labels[right[selected]]
        )[labels]
        is_cross_component = labels[left] != labels[right]
        left = left[is_cross_component]
        right = right[is_cross_component]
