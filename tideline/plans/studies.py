"""End-to-end pipelines for the protection and zone studies, starting from files supplied by a GIS analyst."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import Period
from tideline.operators.ranking import with_global_index
from tideline.operators.series import linear_trend
from tideline.plans.exchange import ingest_geopackages, open_layer
from tideline.plans.exposure import STUDY_PERIOD, Measurements, compute_monthly_series
from tideline.plans.products import TSM
from tideline.plans.protection import publish_protection_overlay, read_protected_shares
from tideline.runtime import run_concurrently
from tideline.sinks.tables import publish, save
from tideline.sinks.vector import write_shapefiles
from tideline.sources.files import typed_attributes
from tideline.sources.listing import resolve_files
from tideline.sources.tables import StudySettings

Source = DataFrame | str


def run_protection_study(
    spark: SparkSession,
    eez: Source,
    ebsa: Source,
    mpa: Source,
    settings: StudySettings,
    output: str,
) -> DataFrame:
    """Run :func:`publish_protection_overlay` on layers from any source supported by :func:`open_layer`.

    Returns each territory's protected share. Data ingested from files and the list of unreadable
    files are saved under ``inputs``.
    """
    layers = (
        open_layer(
            spark, eez, f"{output}/inputs/eez", ["geoname", "pol_type", "iso_ter1"]
        ),
        open_layer(spark, ebsa, f"{output}/inputs/ebsa"),
        open_layer(spark, mpa, f"{output}/inputs/mpa", ["iso3", "no_take"]),
    )
    publish_protection_overlay(*layers, settings, output)
    return read_protected_shares(spark, output)


def run_zone_study(
    spark: SparkSession,
    files: Source,
    measurements: Measurements,
    output: str,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Load each feature in a directory or file table of GeoPackages as a zone, and fit linear trends per zone.

    Publishes ``study_zones``, exports them as Shapefiles, and saves ``monthly_series`` and ``unreadable_files``.
    Returns one row per zone and variable (suspended matter and nitrate), including zones with no measurements.
    """
    zone_keys = ["file_path", "table_name", "zone_index"]
    variables = [TSM, "no3"]
    features = ingest_geopackages(
        resolve_files(spark, files), output
    ).withColumnRenamed("position", "zone_index")
    typed_features = features.select(
        *zone_keys, *typed_attributes({"iso3": "string"}), "geometry"
    )
    zones = publish(
        with_global_index(typed_features, zone_keys, "zone_id"), "study_zones", output
    )

    def save_series() -> DataFrame:
        series = compute_monthly_series(
            zones, "zone_id", measurements, variables
        ).filter(period.holds())
        return save(series, f"{output}/monthly_series")

    series, _ = run_concurrently(
        spark,
        save_series,
        lambda: write_shapefiles(zones, f"{output}/shapefiles", order=zone_keys),
    )
    return (
        zones.withColumn("variable", F.explode(F.lit(variables)))
        .join(
            linear_trend(series, ["zone_id", "variable"], "value", period),
            ["zone_id", "variable"],
            "left",
        )
        .select(
            *zone_keys,
            "variable",
            "iso3",
            "n_months",
            F.col("mean").alias("mean_level"),
            "slope",
        )
        .fillna({"n_months": 0})
    )
