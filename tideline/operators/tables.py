"""DataFrame transformations shared across jobs. All grouping uses partial aggregation, so hot keys are safe."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tideline.functions import names
from tideline.runtime import column

TOTAL = "TOTAL"


def create_df_from_values(
    spark: SparkSession, col_name: str, values: Collection[str]
) -> DataFrame:
    """Create a single-column DataFrame of the distinct ``values``."""
    literal = F.lit(sorted(set(values))).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(literal).alias(col_name))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality.

    Also use this to join skewed data to an aggregate. A plain join would reuse the aggregate's
    partitioning, and Spark only splits skewed partitions when both sides are shuffled for the join.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str, count_col: str = "n_copies"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_col`` and adding the group's row count."""
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), order_col).alias("_row"),
        F.count("*").alias(count_col),
    )
    return grouped.select(*keys, "_row.*", count_col).select(*df.columns, count_col)


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_cols``. Tied rows must be identical."""
    sort_key = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    latest_values = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def first_non_null(col_name: str, order_col: str) -> Column:
    """Return an aggregate expression for a column's first non-null value, ordered by ``order_col``."""
    return F.min_by(
        col_name, F.when(F.col(col_name).isNotNull(), F.col(order_col))
    ).alias(col_name)


def exclude(df: DataFrame, col_name: str, values: Collection[str]) -> DataFrame:
    """Filter out rows where ``col_name`` is in ``values``. Unlike ``NOT IN``, this keeps nulls."""
    return df.filter(F.col(col_name).isNull() | ~F.col(col_name).isin(list(values)))


def fill_from_lookup(
    df: DataFrame, col_name: str, key_col: str, lookup: Mapping[str, str]
) -> DataFrame:
    """Fill nulls in ``col_name`` by looking up ``key_col``. Existing values are never overwritten."""
    if not lookup:
        return df
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(lookup.items())))
    return df.withColumn(
        col_name, F.coalesce(col_name, F.try_element_at(lookup_map, F.col(key_col)))
    )


def with_total_rows(df: DataFrame, key_col: str) -> DataFrame:
    """Duplicate each row under the key ``TOTAL``, so that grouping by ``key_col`` also yields a grand total."""
    return df.withColumn(
        key_col, F.explode(F.array_distinct(F.array(F.col(key_col), F.lit(TOTAL))))
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores. Columns whose names collide are coalesced."""
    groups = defaultdict(dict)
    for field in df.schema:
        groups[names.normalize(field.name)][field.name] = field.dataType
    positional_names = {
        name: f"_{position}" for position, name in enumerate(df.columns)
    }
    merged_cols = [
        F.coalesce(
            *[
                F.col(positional_names[old_name]).cast(
                    _resolve_common_type(types.values())
                )
                for old_name in types
            ]
        ).alias(name)
        for name, types in groups.items()
    ]
    return df.toDF(*positional_names.values()).select(*merged_cols)


def union_layers(*layers: DataFrame) -> DataFrame:
    """Union layers by normalized column name. Missing columns become null; conflicting types are cast to string."""
    layers = [normalize_column_names(layer) for layer in layers]
    types = defaultdict(list)
    for field in chain.from_iterable(layer.schema for layer in layers):
        types[field.name].append(field.dataType)
    aligned = [
        layer.select(
            *[
                column(name).cast(_resolve_common_type(types[name])).alias(name)
                for name in layer.columns
            ]
        )
        for layer in layers
    ]
    return reduce(
        lambda acc, layer: acc.unionByName(layer, allowMissingColumns=True), aligned
    )


def _resolve_common_type(types: Iterable[DataType]) -> DataType:
    distinct_types = set(types)
    return distinct_types.pop() if len(distinct_types) == 1 else StringType()
