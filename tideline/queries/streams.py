"""Streaming queries that process all available input and stop. Rerun with the same ``output`` to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.runtime import new_scratch_path
from tideline.sources.tables import Tables
from tideline.streaming.files import RasterIngestJob
from tideline.streaming.pixels import (
    CurrentTsmJob,
    SurfaceNutrientsJob,
    TurbidityAlertsJob,
)


def stream_raster_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raster files as they arrive in the archive, and summarise them by variable and month."""
    job = RasterIngestJob(spark, output or new_scratch_path(spark))
    job.start(Tables(spark, data_dir).stream("raster_files")).awaitTermination()
    return job.monthly_summary()


def stream_tsm_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a current total suspended matter (TSM) table from late, duplicate and revised deliveries."""
    job = CurrentTsmJob(spark, output or new_scratch_path(spark))
    job.start(Tables(spark, data_dir).stream("tsm_pixels")).awaitTermination()
    return job.monthly_summary()


def stream_nutrient_band_mean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute surface nutrient values from depth bands that arrive separately and out of order."""
    job = SurfaceNutrientsJob(spark, output or new_scratch_path(spark))
    job.start(Tables(spark, data_dir).stream("nutrient_pixels")).awaitTermination()
    return job.surface()


def stream_zonal_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the TSM stream and maintain high-turbidity alerts by zone and month."""
    tables = Tables(spark, data_dir)
    job = TurbidityAlertsJob(
        tables.spread("seagrass_zones"),
        tables["grids"],
        output or new_scratch_path(spark),
    )
    job.start(tables.stream("tsm_pixels")).awaitTermination()
    return job.alerts()
