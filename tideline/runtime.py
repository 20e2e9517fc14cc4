"""Spark runtime helpers: shared scratch space, checkpointing, size-checked broadcasts and parallelism."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 << 20
TASK_ROWS = 1 << 19

_MIN_PARTITION_ROWS = 1 << 10
_MIN_PARTITION_BYTES = 64 << 10
_ROW_GROUP_BYTES = 128 << 20

_TUNING_CONFIG = {
    # Let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Geometry and packed pixels take about a second per megabyte to process, so use all cores even for small inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "512k",
    # Jobs repeat the same stages across layers and batches, so cache generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Partition discovery on a table partitioned by month does not need one task per month.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Call-site capture and loading ICU case mappings each add seconds of overhead, and neither is needed here.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings affect performance only, not results."""
    return SparkSession.builder.config(map=_TUNING_CONFIG)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tideline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{scratch_root(spark)}/tideline-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it is not recomputed and survives executor loss."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    return run_concurrently(spark, *[partial(checkpoint, df) for df in dfs])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    scratch_root(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def size_in_bytes(df: DataFrame) -> int:
    """Compute the size of a flat, materialized DataFrame: eight bytes per value plus all string and binary lengths."""
    lengths = [
        F.octet_length(column(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    n_rows, *totals = df.agg(F.count("*"), *map(F.sum, lengths)).first()
    return 8 * len(df.columns) * n_rows + sum(total or 0 for total in totals)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is at most ``max_bytes``."""
    return F.broadcast(df) if size_in_bytes(df) <= max_bytes else df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Filter by materialized keys with a shuffle-free broadcast semi join. No-op if the keys exceed ``max_bytes``."""
    return (
        df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if size_in_bytes(keys_df) <= max_bytes
        else df
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate without running a job. Use it for tuning only, not correctness."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan so that expensive per-row work runs in parallel.

    Small tables have too few row groups to use all cores. Large tables have enough and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(n_cores, size_bytes // _MIN_PARTITION_BYTES)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * _ROW_GROUP_BYTES
        else df
    )


def repartition_for_join(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for a high-fan-out join, using an explicit partition count to prevent AQE from coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses the available cores and caps each task at about ``TASK_ROWS`` narrow rows.

    Spark sizes tasks by compressed bytes, which greatly underestimates the memory footprint of pixel data.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_PARTITION_ROWS
    )
    return max(1, parallelism, math.ceil(n_rows / TASK_ROWS))


def repartition_by_key_range(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Range-partition about ``n_rows`` rows by ``keys``, with the count from :func:`estimate_num_partitions`.

    No further shuffle is needed to group by the keys or to write a table partitioned by the first key.
    """
    return df.repartitionByRange(
        estimate_num_partitions(df.sparkSession, n_rows), *dict.fromkeys(keys)
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once.

    Catalyst inlines a projected expression into every downstream filter that references it. It cannot
    inline through a generator, so the columns are produced by one.
    """
    struct_col = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*columns_except(df, *columns), F.inline(F.array(struct_col)))


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns of ``df`` except ``names``."""
    return [column(name) for name in df.columns if name not in names]


def column(name: str) -> Column:
    """Return a quoted column reference for a name that may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
