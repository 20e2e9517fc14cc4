"""Bounding box join for groups too large to compare pairwise, based on Brinkhoff, Kriegel and Seeger (SIGMOD 1993).

Each side is range-partitioned and sorted along a space-filling curve over its box coordinates, then packed
into *leaves* of bounded size. Only leaves with intersecting boxes are joined, and a plane sweep pairs their
rows. Cost therefore scales with the number of intersecting boxes, and parallelism with the number of leaf pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions import boxes
from tideline.functions.jvm import call
from tideline.runtime import (
    checkpoint_all,
    column,
    columns_except,
    repartition_for_join,
)

LEAF_ROWS = 512
LEAF_BYTES = 1 << 20


def sweep_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_box: Column,
    right_box: Column,
) -> DataFrame:
    """Return each pair of rows with equal ``keys`` and intersecting bounding boxes exactly once.

    The result may include false positives that overlap on only one axis.
    """
    left_leaves, right_leaves = checkpoint_all(
        _build_leaves(left, keys, left_box, "_left"),
        _build_leaves(right, keys, right_box, "_right"),
    )
    left_index = left_leaves.drop("_left")
    right_index = right_leaves.drop("_right")
    leaf_boxes = F.col("_left_box"), F.col("_right_box")
    if (
        left_index.union(right_index)
        .groupBy(*keys)
        .count()
        .filter(F.col("count") > 2 * LEAF_ROWS)
        .isEmpty()
    ):
        candidates = left_index.join(right_index, list(keys))
    else:
        # A group has too many leaves to pair in one task, so recurse on the leaf bounding boxes.
        renamed = [
            side.toDF(*keys, f"{name}_no", name)
            for side, name in ((left_index, "_a"), (right_index, "_b"))
        ]
        joined = sweep_join(*renamed, keys, F.col("_a"), F.col("_b"))
        candidates = joined.toDF(
            *keys, "_left_no", "_left_box", "_right_no", "_right_box"
        )
    matched_ids = candidates.filter(boxes.near(*leaf_boxes)).select(
        "_left_no", "_right_no"
    )
    leaf_pairs = matched_ids.join(left_leaves, "_left_no").join(
        right_leaves.select("_right_no", "_right"), "_right_no"
    )
    pair_index = F.explode(
        call("box_sweep", F.flatten("_left.sides"), F.flatten("_right.sides"))
    )
    right_size = F.size("_right")
    return (
        repartition_for_join(leaf_pairs, "_left_no", "_right_no")
        .select(*keys, "_left", "_right", pair_index.alias("_pair"))
        .select(
            *keys,
            F.col("_left")[(F.col("_pair") / right_size).cast("int")]["row"].alias(
                "_left"
            ),
            F.col("_right")[F.col("_pair") % right_size]["row"].alias("_right"),
        )
        .select(*keys, "_left.*", "_right.*")
    )


def _build_leaves(
    rows: DataFrame, keys: Sequence[str], box: Column, name: str
) -> DataFrame:
    """Pack rows into leaves, each with its keys, ID, bounding box and a ``name`` array of rows and their bounds."""
    variable_width_cols = [
        column(field) for field, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    byte_lengths = [
        F.zeroifnull(F.octet_length(value)) for value in variable_width_cols
    ]
    entry = F.struct(
        F.array(box.xmin, box.ymin, box.xmax, box.ymax)
        .cast("array<double>")
        .alias("sides"),
        F.struct(*columns_except(rows, *keys)).alias("row"),
    )
    row_hash = F.xxhash64(
        *[column(field) for field, dtype in rows.dtypes if "map<" not in dtype]
    )
    entries = rows.select(
        *keys,
        entry.alias("_entry"),
        box.alias("_box"),
        F.greatest(sum(byte_lengths, F.lit(0)), F.lit(LEAF_BYTES // LEAF_ROWS)).alias(
            "_weight"
        ),
        F.struct(call("box_order", box), row_hash).alias("_order"),
    )
    partitioned = entries.repartitionByRange(*keys, "_order").withColumn(
        "_stretch", F.spark_partition_id()
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy("_order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(
            "_leaf", F.ceil(F.sum("_weight").over(cumulative_window) / LEAF_BYTES)
        )
        .groupBy(*keys, "_stretch", "_leaf")
        .agg(
            boxes.envelope_agg(F.col("_box")).alias(f"{name}_box"),
            F.collect_list("_entry").alias(name),
        )
        .select(
            *keys,
            F.struct(*keys, "_stretch", "_leaf").alias(f"{name}_no"),
            f"{name}_box",
            name,
        )
    )
