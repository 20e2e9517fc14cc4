"""Export layers as Shapefiles and GeoPackages, encoded and written on the executors.

Files go to the ``layer`` subfolder of the export folder. Spark writes that subfolder like a table, so a
rerun overwrites it entirely and leaves any user files next to it untouched. All files are encoded before
writing starts, so a run that fails on bad data leaves the previous export intact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from tideline.formats import geopackage, shapefile
from tideline.functions import geometry as geo
from tideline.runtime import checkpoint, column
from tideline.sinks.files import save_files
from tideline.sinks.tables import rebalance_for_write
from tideline.sources.files import read_files

MAX_FILE_BYTES = 64 << 20

_ENCODED_FILE_SCHEMA = "part string, name string, n_features long, content binary"

Encoder = Callable[[list[list]], dict[str, bytes]]


def write_shapefiles(
    layer: DataFrame,
    folder: str,
    by: str | None = None,
    order: Sequence[str] = (),
    attributes: Sequence[str] | None = None,
    max_bytes: int = MAX_FILE_BYTES,
    dimension: int = 2,
) -> DataFrame:
    """Export a layer as UTF-8 Shapefiles, with a subfolder per value of ``by``, and return the list of files.

    ``dimension`` sets the geometry type of all shapes: 2 for polygons, 1 for lines or 0 for points.
    The format truncates field names to 10 bytes and text to 254. Empty geometries become null shapes.
    All columns are written unless ``attributes`` selects a subset. A set holds at most 255 fields, so the rest go
    to overflow sets ``*-more-N`` with the same shapes in the same order, and the ``order`` columns as the join key.
    """
    selected_fields = [
        field
        for field in _attribute_fields(layer)
        if attributes is None or field.name in attributes
    ]
    if not selected_fields:
        raise ValueError("a Shapefile needs at least one attribute")
    field_types, decimals, value_cols = zip(*map(_dbase_field, selected_fields))
    dbf_fields = list(
        zip([field.name for field in selected_fields], field_types, decimals)
    )
    key_indices = [i for i, field in enumerate(selected_fields) if field.name in order]
    non_key_groups = batched(
        (i for i in range(len(selected_fields)) if i not in key_indices),
        shapefile.MAX_FIELDS - len(key_indices),
    )
    indices_per_set = [
        sorted([*key_indices, *indices]) for indices in non_key_groups
    ] or [key_indices]

    def encode(column_data: list[list]) -> dict[str, bytes]:
        files = {}
        for set_number, indices in enumerate(indices_per_set):
            set_fields = [dbf_fields[i] for i in indices]
            set_values = [column_data[i] for i in indices]
            members = shapefile.write_set(
                set_fields, set_values, *column_data[-2:], dimension
            )
            suffix = f"-more-{set_number}" if set_number else ""
            files |= {
                f"{suffix}.{extension}": content
                for extension, content in members.items()
            }
        return files

    geometry_col = (
        geo.flatten_rings("geometry") if dimension == 2 else F.col("geometry")
    )
    return _export(
        layer, [*value_cols, geometry_col], encode, folder, by, order, max_bytes
    )


def write_geopackages(
    layer: DataFrame,
    folder: str,
    table: str,
    by: str | None = None,
    key: str | None = None,
    max_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Export a layer as feature table ``table``, with a subfolder per value of ``by``; return the list of files.

    ``key`` names a unique integer column to use as the feature ID. Timestamps have millisecond precision.
    """
    attributes = _attribute_fields(layer)
    sqlite_columns = [_sqlite_column(field) for field in attributes]
    column_types = {
        field.name: "INTEGER PRIMARY KEY" if field.name == key else sql_type
        for field, (sql_type, _) in zip(attributes, sqlite_columns)
    }

    def encode(column_data: list[list]) -> dict[str, bytes]:
        return {
            ".gpkg": geopackage.write_file(table, column_types, list(zip(*column_data)))
        }

    value_cols = [*[value for _, value in sqlite_columns], F.col("geometry")]
    return _export(
        layer, value_cols, encode, folder, by, [key] if key else [], max_bytes
    )


def layer_folder(folder: str) -> str:
    """Return the subfolder that holds the files of an export."""
    return f"{folder}/layer"


def read_exported_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files of an export as a file table for :mod:`tideline.sources.vector`."""
    return read_files(spark, layer_folder(folder)).drop("modified_at")


def _export(
    layer: DataFrame,
    value_cols: list[Column],
    encode: Encoder,
    folder: str,
    by: str | None,
    order: Sequence[str],
    max_bytes: int,
) -> DataFrame:
    partition_col = (F.col(by) if by else F.lit(None)).cast("string")
    # A deterministic total order ensures that a retried task splits its rows into the same files.
    tiebreaker = F.xxhash64(*[column(name).cast("string") for name in layer.columns])
    sorted_df = (
        rebalance_for_write(layer, [by]) if by else layer
    ).sortWithinPartitions(partition_col, *order, tiebreaker)
    select_exprs = [partition_col, *value_cols, geo.shape_stats("geometry").box]
    projected_df = sorted_df.select(
        *[expr.alias(f"_{i}") for i, expr in enumerate(select_exprs)]
    )
    byte_lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in projected_df.dtypes[1:]
        if dtype in ("string", "binary")
    ]
    sized_df = projected_df.withColumn(
        "size",
        F.aggregate(
            F.array(*byte_lengths), F.lit(8 * len(select_exprs)), lambda acc, x: acc + x
        ),
    )
    files_df = sized_df.mapInArrow(
        partial(_encode_files, encode=encode, max_bytes=max_bytes), _ENCODED_FILE_SCHEMA
    )

    subfolder = F.concat(F.lit(f"{by}="), F.url_encode("part"))
    encoded_df = checkpoint(
        files_df.withColumn("file_path", F.concat_ws("/", subfolder, "name"))
    )
    save_files(encoded_df, layer_folder(folder))
    return encoded_df.select(
        "part",
        "file_path",
        "n_features",
        F.length("content").cast("long").alias("n_bytes"),
    )


def _encode_files(
    batches: Iterator[pa.RecordBatch], encode: Encoder, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for file_number, ((partition_value, _), slices) in enumerate(
        groupby(_split_batches(batches, max_bytes), itemgetter(0))
    ):
        stem = f"part-{TaskContext.get().partitionId():05d}-{file_number:05d}"
        table = pa.Table.from_batches([batch for _, batch in slices])
        files = encode([values.to_pylist() for values in table.columns[1:-1]])
        yield pa.record_batch(
            {
                "part": pa.array([partition_value] * len(files), pa.string()),
                "name": [stem + suffix for suffix in files],
                "n_features": [len(table)] * len(files),
                "content": pa.array(files.values(), pa.binary()),
            }
        )


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches where the partition changes or the cumulative size crosses a multiple of ``max_bytes``."""
    total_bytes = 0
    for batch in filter(len, batches):
        end_offsets = total_bytes + np.cumsum(batch["size"].to_numpy(), dtype=np.int64)
        size_buckets = end_offsets // max_bytes
        total_bytes = end_offsets[-1]
        partition_codes = (
            batch[0].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        split_points = (
            np.flatnonzero(np.diff(partition_codes) | np.diff(size_buckets)) + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            yield (batch[0][start].as_py(), size_buckets[start]), batch[start:end]


def _attribute_fields(layer: DataFrame) -> list[StructField]:
    return [field for field in layer.schema if field.name != "geometry"]


def _dbase_field(field: StructField) -> tuple[str, int, Column]:
    value = column(field.name)
    match field.dataType:
        case BooleanType():
            return "L", 0, F.when(value, "T").when(~value, "F")
        case IntegralType():
            return "N", 0, value.cast("string")
        case NumericType():
            return "N", 15, value.cast("string")
        case DateType():
            return "D", 0, F.date_format(value, "yyyyMMdd")
        case _:
            return "C", 0, _cast_to_string(field)


def _sqlite_column(field: StructField) -> tuple[str, Column]:
    value = column(field.name)
    match field.dataType:
        case BooleanType():
            return "BOOLEAN", value
        case IntegralType():
            return "INTEGER", value
        case NumericType():
            return "DOUBLE", value.cast("double")
        case DateType():
            return "DATE", _cast_to_string(field)
        case TimestampType():
            return "DATETIME", _cast_to_string(field)
        case _:
            return "TEXT", _cast_to_string(field)


def _cast_to_string(field: StructField) -> Column:
    value = column(field.name)
    match field.dataType:
        case TimestampType():
            iso_options = {
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
                "timeZone": "UTC",
            }
            return F.when(value.isNotNull(), F.to_csv(F.struct(value), iso_options))
        case BinaryType():
            return F.hex(value)
        case ArrayType() | MapType() | StructType():
            return F.to_json(value)
        case _:
            return value.cast("string")
