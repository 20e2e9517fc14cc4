"""Helpers for reading columns and passing them to NumPy in size-bounded Arrow slices."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tideline.runtime import column

# Word-level arrays use about 20x the memory of their text, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet input table: ``documents``, ``labels``, ``pages``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def clean_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(col_name).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_arrow_columns(
    df: DataFrame,
    values: Column,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    cut: Callable[[pa.Array], Iterator[pa.Array]] | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing existing columns of the same name.

    ``compute`` receives a slice of ``values`` (non-null strings, binaries or lists) and returns the new
    columns by name. Each row is evaluated once, however often the columns are referenced. ``cut``
    overrides how a batch is sliced and may also transform its values.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in map(compute, (cut or slices)(batch)):
                arrays = [
                    pa.array(columns[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    result_col = temp_column_name()
    # Wrap the UDF in a generator: Catalyst would inline a plain projection into later filters and re-evaluate it.
    result_df = df.withColumn(
        result_col,
        F.explode(F.array(F.arrow_udf(process_batches, output_schema)(values))),
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes``. Values are not split, so the last may exceed the limit."""
    if pa.types.is_list(values.type):
        sizes = 4 * pc.list_value_length(values).to_numpy()
    else:
        sizes = pc.binary_length(values).to_numpy()
    for start, end in iter_key_runs(
        counts_to_offsets(sizes + _ROW_OVERHEAD_BYTES)[:-1] // slice_bytes
    ):
        yield values[start:end]


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted record batches so that all rows with the same ``key`` are in the same batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` indices of each run of equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(keys)] if len(keys) else [])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
