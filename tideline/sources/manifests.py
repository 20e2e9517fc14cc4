"""Parse CSV manifests in a file table using native Spark expressions.

Spark's CSV reader takes paths and assumes one header for all files. Each manifest has its own
header, and row order matters, so manifests are parsed here instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field may start with a quoted section, in which commas, line breaks and doubled quotes are literal text.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?![\r\n]|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_columns(
    files_df: DataFrame, columns: Mapping[str, str], encoding: str = "UTF-8"
) -> DataFrame:
    """Return each row's ``file_path``, ``row_no`` and the given ``columns`` (output name to CSV header).

    Fields that are empty, or missing from the row or file, are null.
    """
    header = F.transform(_split_fields(F.get("records", 0)), _unquote)
    positions = F.array(
        *[
            F.nullif(F.array_position(header, header_name), F.lit(0)).cast("int")
            for header_name in columns.values()
        ]
    )
    return (
        files_df.select("file_path", _split_records(encoding).alias("records"))
        .withColumn("places", positions)
        .select(
            "file_path", "places", F.posexplode("records").alias("row_no", "record")
        )
        .filter(F.col("row_no") > 0)
        .withColumn("fields", _split_fields(F.col("record")))
        .select(
            "file_path",
            "row_no",
            *[
                _unquote(F.try_element_at("fields", F.col("places")[i])).alias(name)
                for i, name in enumerate(columns)
            ],
        )
    )


def read_first_fields(
    files_df: DataFrame, output_col: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Return the first field of each row in headerless manifests, skipping empty values."""
    records_df = files_df.select(F.explode(_split_records(encoding)).alias("record"))
    return records_df.select(
        _unquote(F.regexp_extract("record", _FIELD_PATTERN, 0)).alias(output_col)
    ).filter(F.col(output_col).isNotNull())


def _split_records(encoding: str) -> Column:
    # Cast UTF-8 content to string, because decode would fail on malformed bytes.
    text = (
        F.col("content").cast("string")
        if encoding == "UTF-8"
        else F.decode("content", encoding)
    )
    return F.regexp_extract_all(
        F.ltrim(text, F.lit("\N{BYTE ORDER MARK}")), F.lit(_RECORD_PATTERN), 0
    )


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"', "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))
