"""Queries that transform raw seagrass records into indexed zones for zonal pollution statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.functions import geometry as geo
from tideline.operators import layers
from tideline.plans import regions, seagrass, territories, zones
from tideline.plans.upkeep import MAX_COORDS
from tideline.runtime import new_scratch_path
from tideline.sources.tables import Tables


def seagrass_dedup_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by country and reported area, keeping the first record, and rank by frequency."""
    beds = Tables(spark, data_dir)["seagrass"]
    return seagrass.rank_by_frequency(
        beds.select("fid", "iso3", "gis_area_k", "species", "surveyed_on")
    )


def seagrass_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining per panel country after each cleaning stage."""
    tables = Tables(spark, data_dir)
    return seagrass.stage_counts(tables["seagrass"], tables.settings().panel)


def seagrass_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where deduplicating by reported area drops distinct geometries or keeps true duplicates."""
    return seagrass.audit_area_deduplication(Tables(spark, data_dir)["seagrass"])


def bed_territory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bed's country code against the maritime zone it lies in."""
    tables = Tables(spark, data_dir)
    return territories.check_territory_codes(tables.spread("seagrass"), tables["eez"])


def seagrass_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode seagrass records into one row per polygon, with its exterior-ring coordinate count."""
    polygons = layers.explode_polygons(Tables(spark, data_dir)["seagrass"])
    return polygons.select(
        "fid",
        "polygon_no",
        "iso3",
        geo.count_outer_coords("geometry").alias("n_coords"),
        "geometry",
    )


def beds_in_significant_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seagrass records that overlap or touch a significant area."""
    tables = Tables(spark, data_dir)
    return layers.spatial_semi_join(tables["seagrass"], "fid", tables["ebsa"]).drop(
        "notes", "geometry"
    )


def beds_in_national_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seagrass records that overlap or touch a protected area of the same country."""
    tables = Tables(spark, data_dir)
    return layers.spatial_semi_join(
        tables["seagrass"], "fid", tables["mpa"], ["iso3"]
    ).drop("notes", "geometry")


def seagrass_country_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the distinct single-part polygons of each panel country as a Shapefile layer."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark)
    polygons = seagrass.export_country_polygons(
        tables["seagrass"], tables.settings().panel, output
    )
    metric_columns = {
        "n_coords": geo.count_outer_coords("geometry"),
        "area": geo.area_or_zero(geo.repaired_area("geometry")),
    }
    return polygons.withColumns(metric_columns).drop("geometry")


def seagrass_zone_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_coords: int = MAX_COORDS,
    tolerance: float = 1.0,
    resume: bool = False,
) -> DataFrame:
    """Publish hand-drawn zones and unmerged beds as one indexed layer, simplifying oversized geometries."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark)
    drawn_zones = tables["seagrass_zones"]
    beds = tables["seagrass"]
    as_is_countries = tables.settings().as_is
    layer = zones.publish_zone_layer(
        drawn_zones, beds, as_is_countries, output, max_coords, tolerance, resume
    )
    return layer.select(
        "source",
        "zone_index",
        "iso3",
        "coords_before",
        "simplified",
        "coords_after",
        "geometry",
    )


def large_country_zone_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export an indexed and simplified zone layer for each large country."""
    tables = Tables(spark, data_dir)
    layer = zones.export_large_countries(
        tables["seagrass_zones"],
        tables.settings().large,
        output or new_scratch_path(spark),
    )
    return layer.select(
        "iso3", "zone_index", "zone_id", "coords_before", "coords_after", "geometry"
    )


def zone_vertex_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the hand-drawn zones and count their vertices to find those that exceed the upload limit."""
    return zones.vertex_count_report(Tables(spark, data_dir)["seagrass_zones"])


def habitat_zones_from_beds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cell_size: float = 0.25,
) -> DataFrame:
    """Publish indexed zones directly from raw records, using grid cells instead of manually selected regions."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark)
    settings = tables.settings()
    return zones.build_zones_from_beds(
        tables["seagrass"], settings.panel, settings.as_is, output, cell_size
    )


def beds_dissolved_by_zone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dissolve single-part polygons by hand-drawn zone and measure each zone's actual seagrass cover."""
    tables = Tables(spark, data_dir)
    return zones.dissolve_beds_by_zone(
        tables.spread("seagrass"),
        tables["seagrass_zones"],
        output or new_scratch_path(spark),
    )


def seagrass_region_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each country's beds into regions by proximity."""
    return zones.cluster_beds(Tables(spark, data_dir)["seagrass"])


def analyst_style_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose zones for each country, modelled on the hand-drawn zones of the other countries."""
    tables = Tables(spark, data_dir)
    return regions.propose_regions(tables.spread("seagrass"), tables["seagrass_zones"])
