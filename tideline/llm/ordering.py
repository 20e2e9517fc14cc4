"""Distributed running sums and range partitioning that never load a whole table or group into one task."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.tables import join_null_safe
from tideline.runtime import checkpoint, collect_bounded

MAX_RANGES = 1_000_000


def with_exclusive_running_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of the same group, ordered by ``order_by``.

    Rows are range-partitioned across all tasks. Each task sums its own partition, and a table with one row
    per group and partition supplies the offsets. Values must be integers or decimals so that the result
    does not depend on partition boundaries. ``df`` is read twice, so it should be narrow and materialized.
    """
    # Range boundaries are randomly sampled, so checkpoint to give both reads below the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_stretch", F.spark_partition_id()
        )
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        partitioned.groupBy(*group_by, "_stretch")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *group_by,
            "_stretch",
            F.sum("_sum")
            .over(preceding_rows.partitionBy(*group_by).orderBy("_stretch"))
            .alias("_carried"),
        )
    )
    local_sum = F.sum(value_col).over(
        preceding_rows.partitionBy(*group_by, "_stretch").orderBy(*order_by)
    )
    joined = join_null_safe(
        partitioned.withColumn("_inside", local_sum),
        partition_offsets,
        [*group_by, "_stretch"],
    )
    running_sum = F.zeroifnull("_carried") + F.zeroifnull("_inside")
    return joined.withColumn(output_col, running_sum).drop(
        "_stretch", "_inside", "_carried"
    )


def compute_range_boundaries(
    df: DataFrame, key_col: str, weight_col: str, target_weight: int
) -> list[int | None]:
    """Split an integer key, nulls last, into ranges of about ``target_weight`` each and return their lower bounds.

    A skewed key that exceeds the target weight is listed once for each range it fills. Boundaries come from
    exact running sums, so the same input gives the same ranges on any cluster.
    """
    n_ranges = F.greatest(
        F.least(F.ceil(F.sum(weight_col) / target_weight), F.count("*")), F.lit(1)
    )
    key_weights = df.groupBy(key_col).agg(
        F.sum(weight_col).alias(weight_col),
        n_ranges.alias("_filled"),
        F.isnull(key_col).alias("_is_null"),
    )
    cumulative = with_exclusive_running_sum(
        key_weights, [], ["_is_null", key_col], weight_col, "_before"
    )
    min_keys = cumulative.groupBy(
        F.expr(f"_before div {int(target_weight)}"), "_filled"
    ).agg(F.min(key_col).alias(key_col))
    exploded = min_keys.select(
        F.explode(F.array_repeat(key_col, F.col("_filled").cast("int")))
    )
    boundaries = [
        boundary for (boundary,) in collect_bounded(exploded, MAX_RANGES, "key ranges")
    ]
    return sorted(boundaries, key=lambda boundary: (boundary is None, boundary or 0))


def range_partition_id(
    key: Column, boundaries: Sequence[int | None], digest: Column | None = None
) -> Column:
    """Return the index of each row's range, found by binary search. Null keys go to the last range.

    Rows of a skewed key that starts several ranges are spread across them in order of a hexadecimal ``digest``,
    which is not evaluated for any other row. Only rows with the same key and digest are guaranteed to be co-located.
    """
    boundary_array = long_array_literal(boundaries)
    ranges_per_key = Counter(boundaries)
    steps = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step) <= key, index + step
        ).otherwise(index)

    def split_skewed_key(last_index: Column) -> Column:
        n_ranges = F.get(
            long_array_literal([ranges_per_key[boundary] for boundary in boundaries]),
            last_index,
        )
        offset = F.shiftright(
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") * n_ranges, 32
        )
        is_skewed = (n_ranges > 1) & F.get(boundary_array, last_index).eqNullSafe(key)
        return F.when(
            is_skewed, (last_index - n_ranges + 1 + offset).cast("int")
        ).otherwise(last_index)

    partition_id = F.when(key.isNull(), max(len(boundaries) - 1, 0)).otherwise(
        F.aggregate(steps, F.lit(0), binary_search_step)
    )
    return (
        partition_id
        if digest is None or len(ranges_per_key) == len(boundaries)
        else F.transform(F.array(partition_id), split_skewed_key)[0]
    )


def long_array_literal(values: Sequence[int | None]) -> Column:
    """Build an ``array<long>`` literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")
