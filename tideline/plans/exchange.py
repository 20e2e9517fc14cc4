"""Import and export layers between tables and desktop GIS file formats."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.formats.shapefile import MAX_TEXT_BYTES
from tideline.functions import geometry as geo
from tideline.operators import layers, overlay
from tideline.operators.ranking import with_global_index
from tideline.operators.record_windows import read_records_near
from tideline.runtime import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    with_columns_evaluated_once,
)
from tideline.sinks.record_index import RecordIndex
from tideline.sinks.tables import save
from tideline.sinks.vector import (
    read_exported_files,
    layer_folder,
    write_geopackages,
    write_shapefiles,
)
from tideline.sources.files import typed_attributes
from tideline.sources.listing import resolve_files, list_files
from tideline.sources.vector import (
    RANGE_BYTES,
    read_geojson_files,
    read_geopackages,
    read_shapefiles,
)

_CLIP_EXPORTS = ("touch_points", "borders", "areas")


def ingest_geopackages(files: DataFrame, output: str) -> DataFrame:
    """Ingest GeoPackages into the ``features`` and ``unreadable_files`` tables, and return ``features``."""
    return _save_decoded_features(read_geopackages(files), output)


def ingest_shapefiles(
    files: DataFrame, output: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Ingest Shapefile sets into the ``features`` and ``unreadable_files`` tables, and return ``features``."""
    return _save_decoded_features(read_shapefiles(files, range_bytes), output)


def extract_shapefiles(
    listing: DataFrame,
    region: DataFrame,
    output: str,
    range_bytes: int = RANGE_BYTES,
    index: str | None = None,
) -> DataFrame:
    """Save the polygons, lines and points that intersect a region as ``features``, without clipping them.

    Only records near the region are read; these and the ``unreadable_files`` are saved under ``nearby``. Bounding boxes
    are cached for later extracts in the ``index`` folder (by default under ``output``) and refreshed only for changed sets.
    """
    indexed = RecordIndex(listing.sparkSession, index or f"{output}/index").refresh(
        listing, range_bytes
    )
    candidates = _save_decoded_features(
        read_records_near(indexed, region, range_bytes), f"{output}/nearby"
    )
    keyed = candidates.withColumn("record", F.struct("file_path", "record_no"))
    intersecting = layers.spatial_semi_join(
        keyed, "record", region, polygons_only=False
    )
    return save(intersecting.drop("record"), f"{output}/features")


def ingest_geojson_files(files: DataFrame, output: str) -> DataFrame:
    """Ingest GeoJSON files into the ``features`` and ``unreadable_files`` tables, and return ``features``."""
    return _save_decoded_features(read_geojson_files(files), output)


def open_layer(
    spark: SparkSession,
    source: DataFrame | str,
    output: str,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Load a layer from a folder, listing or file table of Shapefiles, GeoPackages and GeoJSON files.

    Features are assigned an ``fid`` in file order, with the requested ``attributes`` as strings. They are
    saved under ``output`` along with ``unreadable_files``. A source that is already a layer is returned unchanged.
    """
    if isinstance(source, DataFrame) and "geometry" in source.columns:
        return source
    files = resolve_files(spark, source)
    decoded = read_geopackages(files).drop("fid")
    for features in (
        read_shapefiles(files).withColumnRenamed("record_no", "position"),
        read_geojson_files(files),
    ):
        decoded = decoded.unionByName(features, allowMissingColumns=True)
    indexed = with_global_index(
        _save_decoded_features(decoded, output),
        ["file_path", "table_name", "position"],
        "fid",
    )
    return indexed.select(
        "fid", *typed_attributes(dict.fromkeys(attributes, "string")), "geometry"
    )


def _save_decoded_features(decoded: DataFrame, output: str) -> DataFrame:
    """Save features and report unreadable files. One malformed geometry makes a file suspect, so it is rejected entirely."""
    wkb_error = F.when(
        ~geo.is_well_formed_wkb("geometry"), "a geometry is not well-formed WKB"
    )
    decoded = checkpoint(
        decoded.withColumn("problem", F.coalesce("problem", wkb_error))
    )
    file_errors = (
        decoded.filter(F.col("problem").isNotNull())
        .groupBy("file_path")
        .agg(F.min("problem").alias("problem"))
    )
    unreadable = save(file_errors, f"{output}/unreadable_files")
    features = decoded.join(broadcast_if_small(unreadable), "file_path", "left_anti")
    return save(features.drop("problem"), f"{output}/features")


def export_geopackages(
    layer: DataFrame, folder: str, table: str, by: str | None = None
) -> DataFrame:
    """Export a layer keyed by ``fid`` unchanged, and return the features read back for verification."""
    write_geopackages(layer, folder, table, by, key="fid")
    features = _validate_export(
        read_geopackages(read_exported_files(layer.sparkSession, folder))
    )
    return features.select(
        "fid", *typed_attributes(dict(layer.drop("fid", "geometry").dtypes)), "geometry"
    )


def export_shapefiles(layer: DataFrame, folder: str) -> DataFrame:
    """Export a layer within the limits of the Shapefile format, and return the records read back.

    Geometries are repaired because the format distinguishes holes from outer rings only by winding order.
    The added ``truncated`` attribute flags rows whose text was truncated. Column names must fit in ten bytes.
    """
    too_long = [
        F.octet_length(name) > MAX_TEXT_BYTES
        for name, dtype in layer.dtypes
        if dtype == "string"
    ]
    prepared = with_columns_evaluated_once(
        layer, geometry=geo.repair("geometry")
    ).withColumns(
        {
            "truncated": reduce(or_, too_long, F.lit(False)).eqNullSafe(True),
            "geometry": F.when(geo.area("geometry") >= geo.MIN_AREA, F.col("geometry")),
        }
    )
    write_shapefiles(prepared, folder)
    records = _validate_export(
        read_shapefiles(resolve_files(layer.sparkSession, layer_folder(folder)))
    )
    return records.select(
        *typed_attributes(dict(prepared.drop("geometry").dtypes)), "geometry"
    )


def export_clip(layer: DataFrame, mask: DataFrame, folder: str) -> DataFrame:
    """Export each feature's full intersection with a mask, and return the records read back.

    A Shapefile holds one geometry type, so there are three exports: ``touch_points``, ``borders`` and ``areas``.
    Each has one record per ``fid`` and ``part``, and ``dimension`` identifies the export a record belongs to.
    """
    pieces = checkpoint(layers.clip(layer, "fid", mask))
    attributes = layer.drop("geometry")
    polygons = overlay.assemble_features(
        pieces.filter("dimension = 2"), ["fid"]
    ).filter(geo.area("geometry") >= geo.MIN_AREA)

    def export_dimension(dimension: int, name: str) -> None:
        geometries = (
            polygons
            if dimension == 2
            else pieces.filter(F.col("dimension") == dimension)
        )
        part = F.col("part_no" if dimension == 2 else "cell").alias("part")
        records = attributes.join(
            geometries.select(
                "fid", F.lit(dimension).alias("dimension"), part, "geometry"
            ),
            "fid",
        )
        write_shapefiles(
            records, f"{folder}/{name}", order=["fid", "part"], dimension=dimension
        )

    spark = layer.sparkSession
    run_concurrently(
        spark,
        *[partial(export_dimension, *entry) for entry in enumerate(_CLIP_EXPORTS)],
    )
    export_folders = [
        path
        for name in _CLIP_EXPORTS
        for path in (f"/{name}", layer_folder(f"/{name}"))
    ]
    files = list_files(spark, folder, enter=F.col("file_path").isin(export_folders))
    records = _validate_export(
        read_shapefiles(
            files.filter(F.col("file_path").contains(f"{layer_folder('')}/"))
        )
    )
    return records.select(
        *typed_attributes({**dict(attributes.dtypes), "dimension": "int"}), "geometry"
    )


def _validate_export(decoded: DataFrame) -> DataFrame:
    """Fail the job if an exported file cannot be read back, instead of reporting it as an error row."""
    return decoded.filter(
        F.assert_true(
            F.col("problem").isNull(), F.concat_ws(": ", "file_path", "problem")
        ).isNull()
    )
