"""Helpers for building small DataFrames and input tables from Python rows."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.sources.tables import SCHEMAS


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def create_df(spark, schema, rows):
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_layer_df(spark, geometries):
    """Create a layer DataFrame, using each geometry's index as its ``fid``."""
    return create_df(spark, "fid long, geometry binary", list(enumerate(geometries)))


def write_tables(folder, **tables):
    """Write every input table as Parquet and return the folder path. Tables are empty unless rows are given."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)
