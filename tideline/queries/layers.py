"""Entry points for validating, repairing and simplifying polygon layers, and for GIS import and export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import geometry as geo
from tideline.operators.tables import union_layers
from tideline.plans import exchange, territories, upkeep
from tideline.plans.archive import get_landing_zone
from tideline.plans.protection import protection_level
from tideline.runtime import new_scratch_path
from tideline.sinks.record_index import RecordIndex
from tideline.sources.files import typed_attributes
from tideline.sources.listing import resolve_files
from tideline.sources.tables import LAYERS, Tables
from tideline.sources.vector import RANGE_BYTES, is_shapefile_member


def layer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty, invalid, duplicate and globe-spanning geometries in each polygon layer."""
    tables = Tables(spark, data_dir)
    return upkeep.quality_report({name: tables[name] for name in LAYERS})


def stacked_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all polygon layers into one table with a merged schema, tagging each row with its ``layer_name``."""
    tables = Tables(spark, data_dir)
    return union_layers(
        *[tables[name].select(F.lit(name).alias("layer_name"), "*") for name in LAYERS]
    )


def ebsa_by_region(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dissolve the significant areas (EBSAs) into a layer of sea regions and return each region's area in km2."""
    return upkeep.dissolve_regions(
        Tables(spark, data_dir)["ebsa"], "workshop", output or new_scratch_path(spark)
    )


def mpa_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the protected areas with invalid geometries repaired and valid ones unchanged."""
    repaired = upkeep.repair_layer(
        Tables(spark, data_dir).spread("mpa"), output or new_scratch_path(spark)
    )
    return repaired.select(
        "fid", "state", *_geometry_metrics("n_polygons"), _area(F.col("geometry"))
    )


def ebsa_dissolve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dissolve all EBSAs into one mask and list its individual polygons."""
    return upkeep.dissolve_to_polygons(
        Tables(spark, data_dir)["ebsa"], output or new_scratch_path(spark)
    )


def mpa_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of protected areas that overlap or touch."""
    return upkeep.find_overlapping_protected_areas(Tables(spark, data_dir)["mpa"])


def mpa_map_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the protected areas for maps, keeping every geometry valid and close to the original."""
    return upkeep.simplify_for_maps(Tables(spark, data_dir).spread("mpa"))


def oversized_zone_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subdivide the seagrass zones that exceed the vertex limit, preserving their area."""
    return upkeep.split_oversized(Tables(spark, data_dir).spread("seagrass_zones"))


def geopackage_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mounted_folder: str | None = None,
) -> DataFrame:
    """Read GeoPackages into one layer with a zone index.

    Reads from ``mounted_folder`` if given, which supports files of any size, and otherwise from the file table.
    """
    files = resolve_files(
        spark, mounted_folder or Tables(spark, data_dir)["source_files"], "*.gpkg"
    )
    features = exchange.ingest_geopackages(files, output or new_scratch_path(spark))
    return features.select(
        "file_path",
        "table_name",
        "fid",
        F.col("position").alias("zone_index"),
        *typed_attributes({"iso3": "string", "layer": "string"}),
        *_geometry_metrics("n_polygons"),
        _area(geo.repair("geometry")),
    )


def shapefile_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all Shapefile sets into one layer with attributes and properly nested polygons."""
    files = Tables(spark, data_dir)["source_files"]
    return _describe_records(
        exchange.ingest_shapefiles(files, output or new_scratch_path(spark))
    )


def shapefile_range_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read Shapefile sets of any size in record ranges.

    If no folder is given, the files are first copied from the file table to the landing zone.
    """
    output = output or new_scratch_path(spark)
    files = _shapefile_listing(spark, data_dir, folder, output)
    return _describe_records(exchange.ingest_shapefiles(files, output, range_bytes))


def shapefile_region_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
    codes: Sequence[str] | None = None,
    range_bytes: int = RANGE_BYTES,
    index: str | None = None,
) -> DataFrame:
    """Extract the Shapefile records that intersect the 200-mile EEZs of the given territories (all by default)."""
    output = output or new_scratch_path(spark)
    zones = territories.filter_exclusive_zones(Tables(spark, data_dir).spread("eez"))
    region = zones.filter(F.col("iso_ter1").isin(*codes)) if codes else zones
    files = _shapefile_listing(spark, data_dir, folder, output)
    return _describe_records(
        exchange.extract_shapefiles(files, region, output, range_bytes, index)
    )


def shapefile_index_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Refresh the spatial index of Shapefile sets and list each set's geometry count, bounds and any error."""
    output = output or new_scratch_path(spark)
    files = _shapefile_listing(spark, data_dir, folder, output)
    return RecordIndex(spark, f"{output}/index").refresh(files).catalog()


def geopackage_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the protected areas as GeoPackages per protection class, then read them back and return a summary."""
    classified = Tables(spark, data_dir)["mpa"].withColumn(
        "protection", protection_level()
    )
    exported = exchange.export_geopackages(
        classified,
        output or new_scratch_path(spark),
        "protected_areas",
        by="protection",
    )
    attributes = [
        "fid",
        "protection",
        "name",
        "desig",
        "iso3",
        "status_yr",
        "listed_at",
    ]
    feature_stats = exported.select(
        *attributes, *_geometry_metrics("n_polygons", "n_coords", "box")
    )
    return feature_stats.select(
        *attributes, "n_polygons", "n_coords", "box.xmin", "box.ymax"
    )


def shapefile_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the EBSAs within the limits of the Shapefile format, then read them back and return a summary."""
    exported = exchange.export_shapefiles(
        Tables(spark, data_dir)["ebsa"], output or new_scratch_path(spark)
    )
    return exported.select(
        "fid", "name", "workshop", "notes", "truncated", _area(F.col("geometry"))
    )


def eez_ebsa_clip_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the polygon, line and point intersections of 200-mile EEZs with EBSAs.

    Returns each zone's point count, border length and shared area, computed from the exported files.
    """
    tables = Tables(spark, data_dir)
    zones = territories.filter_exclusive_zones(tables.spread("eez")).select(
        "fid", "geoname", "iso_ter1", "geometry"
    )
    exported = exchange.export_clip(
        zones, tables["ebsa"], output or new_scratch_path(spark)
    )
    metrics = {
        "n_points": geo.shape_stats("geometry").n_coords,
        "border_length": geo.length("geometry"),
    }
    metrics |= {"shared_area": geo.area("geometry")}
    totals = [
        F.zeroifnull(F.sum(F.when(F.col("dimension") == dimension, metric))).alias(name)
        for dimension, (name, metric) in enumerate(metrics.items())
    ]
    return exported.groupBy("fid", "geoname", "iso_ter1").agg(*totals)


def _shapefile_listing(
    spark: SparkSession, data_dir: str, folder: str | None, output: str
) -> DataFrame:
    if folder:
        return resolve_files(spark, folder)
    member_files = Tables(spark, data_dir)["source_files"].filter(is_shapefile_member())
    landing_zone = get_landing_zone(spark, output)
    landing_zone.fetch(member_files, member_files)
    return landing_zone.listing()


def _describe_records(records: DataFrame) -> DataFrame:
    return records.select(
        "file_path",
        "record_no",
        *typed_attributes({"name": "string", "depth_m": "double"}),
        *_geometry_metrics("n_polygons", "n_holes"),
        _area(F.col("geometry")),
    )


def _geometry_metrics(*names: str) -> list[Column]:
    return [geo.shape_stats("geometry")[name].alias(name) for name in names]


def _area(shape: Column) -> Column:
    return F.when(
        F.col("geometry").isNotNull(), geo.area_or_zero(geo.area(shape))
    ).alias("area")
