"""Connected components, by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.runtime import checkpoint

EDGES_PER_TASK = 500_000


def with_connected_component(
    df: DataFrame,
    node_column: str,
    edges: DataFrame,
    output_column: str = "component",
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add the minimum node id in each row's connected component. ``edges`` has two node id columns.

    Each iteration repartitions the edges to about ``links_per_task`` per task. Every node is merged into the
    node with the smallest hash that any task finds connected to it, and the edges are relabelled, until none
    remain. Each iteration shrinks the graph by at least a constant factor, regardless of its diameter, and a
    high-degree node costs only a partial aggregate.
    """
    edges = checkpoint(_drop_self_loops(edges.toDF("a", "b")))
    mappings = []
    while n_edges := edges.count():
        mappings.append(
            checkpoint(
                _find_local_components(
                    edges, math.ceil(n_edges / links_per_task), seed=len(mappings)
                )
            )
        )
        edges = checkpoint(
            _drop_self_loops(
                _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            ).distinct()
        )
    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = checkpoint(_relabel(mapping, "label", labels))
    labels = _relabel(labels, "label", labels.groupBy("label").agg(F.min("node")))
    return _relabel(
        df.withColumn(output_column, F.col(node_column)), output_column, labels
    )


def compute_component_labels(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the minimum node id in their component, given in-memory edges."""
    labels = np.arange(n_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        a, b = labels[a], labels[b]
        a, b = a[a != b], b[a != b]
    return labels


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").cast("long").alias("a"), F.greatest("a", "b").cast(
        "long"
    ).alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints)


def _find_local_components(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    """Map each ``node`` to the ``label`` it merges into, based on the components within each partition."""
    rank = partial(F.xxhash64, F.lit(seed))
    partitioned = edges.repartition(n_partitions).select(
        "a", "b", rank("a").alias("rank_a"), rank("b").alias("rank_b")
    )
    local_labels = partitioned.mapInArrow(_label_partition, "node long, label long")
    return local_labels.groupBy("node").agg(
        F.min_by("label", rank("label")).alias("label")
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace a column's values using a two-column mapping. Unmapped values are left unchanged."""
    # A null-safe join reshuffles both sides, which lets Spark split the skewed partition of a high-degree node.
    joined = df.join(
        mapping.toDF("_old", "_new"), F.col(column).eqNullSafe(F.col("_old")), "left"
    )
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrays = [
        np.column_stack([values.to_numpy() for values in batch.columns])
        for batch in batches
    ]
    if arrays:
        endpoints, ranks = np.hsplit(np.concatenate(arrays), 2)
        # Hashing a long is a bijection, so ranks uniquely identify nodes.
        _, first_indices, node_indices = np.unique(
            ranks.ravel(), return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_indices]
        labels = compute_component_labels(
            len(nodes), node_indices[0::2], node_indices[1::2]
        )
        yield pa.record_batch({"node": nodes, "label": nodes[labels]})
