"""Parquet table I/O. All writes and overwrites use Spark's commit protocol, so task retries are safe."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.functions import names
from tideline.operators.tables import keep_latest
from tideline.paths import get_completion_time, exists, is_complete, qualify_path, touch
from tideline.runtime import (
    collect_bounded,
    new_scratch_path,
    estimate_num_partitions,
    run_concurrently,
)

MAX_PARTITIONS = 1_000_000
MAX_OPEN_FILES = 16

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def save(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads the written data."""
    # Restarts rely on the _SUCCESS marker, which a cluster may have disabled.
    df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_all(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Save independent tables concurrently, each to ``folder/name``."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *[partial(save, df, f"{folder}/{name}") for name, df in tables.items()]
    )


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch space. Unlike a checkpoint, this supports column pruning."""
    return save(df, new_scratch_path(df.sparkSession))


def publish(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Write a table to ``folder/name`` and register it in the catalog, replacing any table of that name."""
    name = names.normalize(name)
    path = f"{folder}/{name}"
    df.write.mode("overwrite").format("parquet").option(
        "path", qualify_path(df.sparkSession, path)
    ).saveAsTable(name)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, path):
        return empty_dataframe(spark, struct_type)
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows for a partitioned write: a small partition goes to one task, a large one is split across many."""
    return df.hint("rebalance", *partition_by)


def repartition_by_row_count(
    df: DataFrame,
    partition_by: Sequence[str],
    split_by: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Like :func:`rebalance_for_write`, but use row counts to create evenly sized tasks, numbered by ``_task``.

    :func:`estimate_num_partitions` sets the task count. Table partitions get contiguous row ranges, so each task
    writes only a few of them. A partition that spans several tasks is split by a hash of ``split_by``.
    Grouping by ``_task`` and any other columns needs no further shuffle.
    A row that its task will expand counts as ``weight`` rows, which must be at least one.
    """
    keyed_df = df.withColumn("_partition", F.xxhash64(*partition_by))
    counts_df = keyed_df.groupBy("_partition").agg(
        F.count("*") if weight is None else F.sum(weight)
    )
    sizes = dict(sorted(collect_bounded(counts_df, MAX_PARTITIONS, "partitions")))
    *start_offsets, n_rows = accumulate(sizes.values(), initial=0)
    row_ranges = pa.table(
        {
            "_partition": list(sizes),
            "_start": start_offsets,
            "_size": list(sizes.values()),
        }
    )
    lookup_df = df.sparkSession.createDataFrame(
        row_ranges, "_partition long, _start long, _size long"
    )
    n_tasks = estimate_num_partitions(df.sparkSession, n_rows)
    row_offset = F.col("_start") + F.pmod(F.xxhash64(*split_by), F.col("_size"))
    task_id = (row_offset / max(1, math.ceil(n_rows / n_tasks))).cast("int")
    assigned_df = keyed_df.join(
        F.broadcast(lookup_df), "_partition", "left"
    ).withColumn("_task", task_id)
    return assigned_df.drop(*lookup_df.columns).repartitionById(n_tasks, "_task")


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily make the session's partitioned writes keep one file open per partition instead of sorting rows.

    This suits tasks with a bounded number of rows in few partitions. A task that reaches ``MAX_OPEN_FILES``
    falls back to sorting its remaining rows.
    """
    previous_value = spark.conf.get(_MAX_WRITERS_CONF_KEY)
    spark.conf.set(_MAX_WRITERS_CONF_KEY, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONF_KEY, previous_value)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def build_partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a predicate that prunes a partitioned table to the partitions present in ``df``."""
    partition_name = F.concat_ws("/", *partition_by)
    partitions = collect_bounded(
        df.select(*partition_by).distinct().select(partition_name),
        MAX_PARTITIONS,
        "partitions",
    )
    return partition_name.isin([name for (name,) in partitions])


def upsert(
    updates_df: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    partition_by: Sequence[str],
    few_repeats: bool = False,
    split_by: Sequence[str] = (),
) -> Column:
    """Upsert rows into a table, keeping the row with the greatest ``order`` for each key.

    Duplicate and late-arriving rows are safe. Only the partitions affected by the updates are read and
    rewritten; the returned predicate selects them. A key must always map to the same partition.

    Overwriting a partition is not atomic, so merged rows are first saved to a journal next to the table.
    If the overwrite is interrupted, the next call completes it by replaying the journal.

    Set ``few_repeats`` when duplicates are rare and deduplicating before the shuffle would only waste memory.
    Rows are then counted and shuffled as is into tasks of bounded size. This reads ``updates_df`` an extra time,
    so pass a plain scan. Rows of a partition with equal ``split_by`` values (a subset of the keys) share a file.
    """
    spark = updates_df.sparkSession
    journal_path = f"{path}_journal"

    def repartition_for_write(df: DataFrame) -> DataFrame:
        return (
            repartition_by_row_count(df, partition_by, split_by or keys)
            if few_repeats
            else rebalance_for_write(df, partition_by)
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        if few_repeats:
            return keep_latest(repartition_for_write(df), [*keys, "_task"], order).drop(
                "_task"
            )
        return keep_latest(df, keys, order)

    def apply_journal() -> None:
        replace_partitions(
            repartition_for_write(spark.read.parquet(journal_path)).drop("_task"),
            path,
            partition_by,
        )
        touch(spark, f"{journal_path}/_APPLIED")

    if not exists(spark, path):
        replace_partitions(
            (
                deduplicate(updates_df)
                if few_repeats
                else repartition_for_write(deduplicate(updates_df))
            ),
            path,
            partition_by,
        )
        return F.lit(True)
    if is_complete(spark, journal_path) and not exists(
        spark, f"{journal_path}/_APPLIED"
    ):
        apply_journal()
    partition_filter = build_partition_filter(updates_df, partition_by)
    save(
        deduplicate(
            load(spark, path, updates_df.schema)
            .filter(partition_filter)
            .unionByName(updates_df)
        ),
        journal_path,
    )
    apply_journal()
    return partition_filter


class ResumableSteps:
    """Saves the output of each step of a job, in execution order.

    With ``resume``, a step completed by an earlier run is read back instead of recomputed, provided
    that it is not older than the preceding step.
    """

    def __init__(self, spark: SparkSession, folder: str, resume: bool = False) -> None:
        self._spark = spark
        self._folder = folder
        self._resume = resume
        self._previous = 0

    def run(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and save a step's result, or reuse the saved result when resuming."""
        path = f"{self._folder}/{name}"
        if self._resume and is_complete(self._spark, path):
            completed_at = get_completion_time(self._spark, path)
            if completed_at >= self._previous:
                self._previous = completed_at
                return self._spark.read.parquet(path)
        self._resume = False
        return save(compute(), path)
