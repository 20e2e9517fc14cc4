"""Parse GeoJSON documents into feature rows and merge their properties into one typed schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions import geometry as geo
from tideline.functions import names
from tideline.functions.jvm import call
from tideline.runtime import (
    collect_bounded,
    columns_except,
    with_columns_evaluated_once,
)

POLYGON_TYPES = ("Polygon", "MultiPolygon")
MAX_PROPERTY_NAMES = 100_000

# Maps the type Spark infers for a JSON scalar to a column type. All other types become strings.
_PROPERTY_TYPE_MAP = {
    "BOOLEAN": "boolean",
    "BIGINT": "double",
    "DECIMAL": "double",
    "DOUBLE": "double",
}


def is_json(body_col: str = "body") -> Column:
    """Check whether a binary column is valid UTF-8 and contains exactly one complete JSON value."""
    return F.is_valid_utf8(F.col(body_col).cast("string")) & call(
        "json_is_one_value", _decode_body(body_col)
    )


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse each ``body``, adding a ``verdict`` and, if it is ``ok``, ``features`` as an array of JSON strings.

    The other ``verdict`` values are ``not_fetched`` (null body), ``bad_json`` and ``not_geojson``.
    """
    text, root = _decode_body("body"), F.col("_top")
    parsed_json = F.when(
        F.col("_is_json"), F.from_json(text, "type string, features array<string>")
    )
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(documents_df, _is_json=is_json()), _top=parsed_json
    )
    features = F.when(root.type == "Feature", F.array(text)).when(
        root.type == "FeatureCollection", root.features
    )
    parse_status = (
        F.when(F.col("body").isNull(), "not_fetched")
        .when(~F.col("_is_json"), "bad_json")
        .when(F.col("features").isNull(), "not_geojson")
        .otherwise("ok")
    )
    return (
        parsed_df.withColumn("features", features)
        .withColumn("verdict", parse_status)
        .drop("_is_json", "_top")
    )


def explode_features(parsed_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per feature with ``feature_no``, ``geometry_type``, WKB ``geometry`` and ``properties``.

    ``properties`` is an array of structs in document order: ``key``, normalised ``name``, string ``value``
    and ``kind`` (``double``, ``boolean`` or ``string``). If several keys normalise to the same name, only the
    first non-null value is kept. With ``keep_empty``, a document without features yields one row of nulls.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    passthrough_cols = columns_except(parsed_df, "body", "features")
    parsed_json = F.from_json(
        "_text", "geometry struct<type:string>, properties string"
    )
    exploded_df = with_columns_evaluated_once(
        parsed_df.select(
            *passthrough_cols, explode("features").alias("feature_no", "_text")
        ),
        _feature=parsed_json,
    )
    entries = F.map_entries(F.from_json("_feature.properties", "map<string,variant>"))
    features_df = exploded_df.select(
        *passthrough_cols,
        "feature_no",
        F.col("_feature.geometry.type").alias("geometry_type"),
        geo.from_geojson("_text").alias("geometry"),
        F.transform(entries, _parse_property).alias("properties"),
    )
    return _nullify_duplicate_properties(features_df)


def property_values() -> Column:
    """Return a feature's non-null properties as a map from normalised name to string value."""
    non_null_properties = F.filter("properties", lambda entry: entry.value.isNotNull())
    return F.map_from_entries(
        F.transform(
            non_null_properties, lambda entry: F.struct(entry["name"], entry.value)
        )
    )


def describe_properties(features_df: DataFrame) -> DataFrame:
    """Profile each normalised key (``column_name``): ``spellings``, non-null count ``n_filled`` and ``merged_type``."""
    value_type = F.when(F.col("value").isNotNull(), F.col("kind")).alias("kind")
    key_counts_df = (
        features_df.select(F.inline("properties"))
        .groupBy("name", "key", value_type)
        .count()
    )
    return key_counts_df.groupBy(F.col("name").alias("column_name")).agg(
        F.array_join(F.array_sort(F.collect_set("key")), "|").alias("spellings"),
        F.sum(F.when(F.col("kind").isNotNull(), F.col("count")).otherwise(0)).alias(
            "n_filled"
        ),
        F.when(F.min("kind") == F.max("kind"), F.min("kind"))
        .otherwise("string")
        .alias("merged_type"),
    )


def pivot_properties(features_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Pivot ``properties`` into one typed column per row of :func:`describe_properties`. Missing values are null.

    Names that collide with an existing column are prefixed with ``property_``. Raises an error if there are
    more than ``MAX_PROPERTY_NAMES`` properties, since a table that wide is unusable in practice.
    """
    schema_rows = collect_bounded(
        profile_df.select("column_name", "merged_type"),
        MAX_PROPERTY_NAMES,
        "property names",
    )
    types = dict(sorted(schema_rows))
    used_names = {"", *features_df.columns}
    columns = []
    for name, merged_type in types.items():
        alias = name
        while alias in used_names or (alias != name and alias in types):
            alias = f"property_{alias}"
        used_names.add(alias)
        columns.append(
            F.try_element_at("_values", F.lit(name)).cast(merged_type).alias(alias)
        )
    return with_columns_evaluated_once(features_df, _values=property_values()).select(
        *columns_except(features_df, "properties"), *columns
    )


def _decode_body(body_col: str) -> Column:
    return F.ltrim(F.col(body_col).cast("string"), F.lit("\N{BYTE ORDER MARK}"))


def _parse_property(entry: Column) -> Column:
    variant_type = F.substring_index(F.schema_of_variant(entry.value), "(", 1)
    type_map = F.map_from_arrays(
        F.lit(list(_PROPERTY_TYPE_MAP)), F.lit(list(_PROPERTY_TYPE_MAP.values()))
    )
    return F.struct(
        entry.key.alias("key"),
        names.normalize_col(entry.key).alias("name"),
        entry.value.cast("string").alias("value"),
        F.coalesce(F.try_element_at(type_map, variant_type), F.lit("string")).alias(
            "kind"
        ),
    )


def _nullify_duplicate_properties(features_df: DataFrame) -> DataFrame:
    """Keep the first non-null value for each normalised name and set the rest to null, preserving property order."""

    def build_sort_key(entry: Column, position: Column) -> Column:
        return F.struct(
            entry["name"].alias("label"),
            entry.value.isNull().alias("is_blank"),
            position.alias("place"),
        )

    def flag_duplicate(sort_key: Column, rank: Column) -> Column:
        return F.struct(
            sort_key.place.alias("place"),
            F.get("_by_name", rank - 1).label.eqNullSafe(sort_key.label).alias("late"),
        )

    def nullify_if_duplicate(entry: Column, flag: Column) -> Column:
        return entry.withField("value", F.when(~flag.late, entry.value))

    keyed_df = features_df.withColumn(
        "_by_name", F.sort_array(F.transform("properties", build_sort_key))
    )
    duplicate_flags = F.sort_array(F.transform("_by_name", flag_duplicate))
    return keyed_df.withColumn(
        "properties", F.zip_with("properties", duplicate_flags, nullify_if_duplicate)
    ).drop("_by_name")
