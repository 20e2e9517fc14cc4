"""DataFrames of files, the input to every decoder.

A *file table* has each file's ``file_path`` and ``content``. A *listing* has its ``file_path``, ``location`` and
``n_bytes`` instead, so that tasks can read byte ranges from shared storage. Paths are relative to a root
folder, for example ``/tsm/a.nc``. Both may have ``modified_at``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.paths import qualify_path
from tideline.runtime import columns_except
from tideline.storage import open_file

TASK_BYTES = 64 << 20

# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 64 << 10


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files that Spark wrote under a folder as a file table. Spark skips empty and hidden files."""
    relative_path = F.substr("path", F.lit(len(qualify_path(spark, folder)) + 1))
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return files_df.select(
        relative_path.alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def is_listing(files_df: DataFrame) -> bool:
    """Return whether the DataFrame references files in storage rather than holding their content."""
    return "location" in files_df.columns


def file_column(files_df: DataFrame) -> str:
    """Return the name of the column whose values :func:`tideline.storage.open_file` can open."""
    return "location" if is_listing(files_df) else "content"


def with_content(files_df: DataFrame) -> DataFrame:
    """Load a listing into a file table, for non-splittable formats. A file table is returned unchanged."""
    if not is_listing(files_df):
        return files_df

    def get_row_weight(row: tuple) -> float:
        return 1 + len(row[0]) / _FILE_OPEN_COST_BYTES

    return expand_rows(
        repartition_by_bytes(files_df, F.col("n_bytes")),
        ["location"],
        _read_whole_file,
        "content binary",
        256,
        get_row_weight,
    )


def _read_whole_file(location: str) -> list[tuple]:
    with open_file(location) as file:
        return [(file.read(),)]


def split_files(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Explode each listed file into ``n_shares`` splits, numbered by ``share``. Inline content is a single split."""
    if not is_listing(files_df):
        return files_df.withColumns({"share": F.lit(0), "n_shares": F.lit(1)})
    split_counts_df = files_df.withColumn(
        "n_shares", F.greatest(F.ceil(F.col("n_bytes") / split_bytes), F.lit(1))
    )
    splits_df = split_counts_df.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    )
    return repartition_by_bytes(
        splits_df, F.col("n_bytes") / F.col("n_shares"), split_bytes
    )


def repartition_by_bytes(
    reads_df: DataFrame, n_bytes: Column, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Repartition a materialized table of file reads into tasks of about ``task_bytes``.

    Spark cannot estimate the I/O cost of these rows itself.
    """
    n_reads, total_bytes = reads_df.agg(
        F.count("*"), F.zeroifnull(F.sum(n_bytes + _FILE_OPEN_COST_BYTES))
    ).first()
    n_tasks = max(
        reads_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / task_bytes),
    )
    return reads_df.repartition(max(1, min(n_reads, n_tasks)))


def expand_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    expand_fn: Callable[..., Iterable[tuple]],
    schema: str,
    batch_rows: int = 4096,
    weigh: Callable[[tuple], float] | None = None,
) -> DataFrame:
    """Flat-map ``expand_fn`` over each row's ``input_cols``, replacing them with the columns of ``schema``.

    Other columns are passed through, and short tuples are padded with nulls. Output is emitted in Arrow
    batches of at most ``batch_rows`` rows; ``weigh`` returns how many rows a large row counts as.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = df.select(*columns_except(df, *input_cols)).schema
    added_arrow_schema = to_arrow_schema(added_schema)

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        columns = [
            batch[name].take(source_indices) for name in passthrough_schema.names
        ]
        columns += [
            pa.array(values, field.type)
            for field, values in zip(added_arrow_schema, zip(*rows))
        ]
        return pa.record_batch(
            columns, names=passthrough_schema.names + added_schema.names
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, batch_weight = [], [], 0
            for source_index, args in enumerate(
                zip(*[batch[name].to_pylist() for name in input_cols])
            ):
                for row in expand_fn(*args):
                    source_indices.append(source_index)
                    rows.append(row + (None,) * (len(added_arrow_schema) - len(row)))
                    batch_weight += weigh(row) if weigh else 1
                    if batch_weight >= batch_rows:
                        yield build_batch(batch, source_indices, rows)
                        source_indices, rows, batch_weight = [], [], 0
            if rows:
                yield build_batch(batch, source_indices, rows)

    return df.mapInArrow(
        expand_batches, StructType(passthrough_schema.fields + added_schema.fields)
    )


def typed_attributes(column_types: Mapping[str, str]) -> list[Column]:
    """Extract typed columns from a feature's ``attributes`` map. Missing values and failed casts become null."""
    return [
        F.try_element_at("attributes", F.lit(name)).try_cast(dtype).alias(name)
        for name, dtype in column_types.items()
    ]
