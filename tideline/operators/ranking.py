"""Skew-tolerant row numbering that avoids sorting a whole group in one task.

A ``row_number`` window sends each group to a single task, which fails when one country holds a third
of a layer. Instead, rows are range-partitioned and sorted across all tasks, and a small table of counts
converts each row's offset within its partition into its index within the group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.tables import join_null_safe
from tideline.runtime import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row's offset within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33


def with_group_index(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    index_column: str,
    start: int = 0,
) -> DataFrame:
    """Number the rows of each group consecutively. Null keys form a group, and ``order`` must have no ties."""
    sorted_df = _sort_with_partition_offsets(df, [*by, *order])
    running_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_partition"))
    offsets = (
        sorted_df.groupBy(*by, "_partition")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            *by,
            "_partition",
            (running_count - F.col("_rows") - F.col("_first")).alias("_shift"),
        )
    )
    joined = join_null_safe(sorted_df, offsets, [*by, "_partition"])
    return joined.withColumn(
        index_column, F.col("_place") + F.col("_shift") + start
    ).drop("_partition", "_place", "_shift")


def with_global_index(df: DataFrame, order: SortOrder, index_column: str) -> DataFrame:
    """Number all rows consecutively from 0. Only one count per partition is collected to the driver."""
    sorted_df = _sort_with_partition_offsets(df, order)
    counts = dict(sorted_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (counts.get(partition, 0) for partition in range(max(counts, default=0))),
        initial=0,
    )
    global_index = F.lit(list(offsets))[F.col("_partition")] + F.col("_place")
    return sorted_df.withColumn(index_column, global_index).drop("_partition", "_place")


def top_k(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int, rank_column: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= k)


def _sort_with_partition_offsets(df: DataFrame, order: SortOrder) -> DataFrame:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    row_offset = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    # Range boundaries come from random sampling, so checkpoint to give both consumers the same partitioning.
    return checkpoint(
        sorted_df.withColumns(
            {"_partition": F.spark_partition_id(), "_place": row_offset}
        )
    )
