"""Queries over monthly total suspended matter (TSM) and nutrient pixels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import rasters
from tideline.plans import models, pixels
from tideline.plans.exposure import Measurements
from tideline.sources.tables import Tables


def georeferenced_tsm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid TSM readings with the longitude and latitude of each pixel."""
    tables = Tables(spark, data_dir)
    return rasters.georeference(
        rasters.get_latest_valid_readings(tables["tsm_pixels"], "tsm"), tables["grids"]
    )


def nutrient_band_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the surface bands of each nutrient into georeferenced pixels."""
    tables = Tables(spark, data_dir)
    return pixels.compute_surface_nutrients(tables["nutrient_pixels"], tables["grids"])


def tsm_mean_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four downsampled overview levels for each monthly TSM raster."""
    return pixels.build_tsm_pyramid(Tables(spark, data_dir)["tsm_pixels"])


def raster_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit TSM deliveries per grid and month for gaps, duplicates, revisions, no-data values and latency."""
    tables = Tables(spark, data_dir)
    return pixels.audit_deliveries(tables["tsm_pixels"], tables["grids"])


def pixel_trend_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten-year TSM trend for each observed pixel."""
    tables = Tables(spark, data_dir)
    return pixels.build_trend_map(tables["tsm_pixels"], tables["grids"])


def tsm_regrid_to_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample TSM onto the coarse nutrient grids and join it to their nitrate values."""
    return pixels.resample_tsm_to_nutrient_grids(
        Measurements.from_tables(Tables(spark, data_dir))
    )


def tsm_by_protection_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate TSM by year for fully protected, partly protected and unprotected waters."""
    tables = Tables(spark, data_dir)
    return pixels.compute_tsm_by_protection(
        tables["tsm_pixels"], tables["grids"], tables.spread("mpa")
    )


def turbidity_plumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly plumes as connected components of turbid pixels, including across grid boundaries."""
    tables = Tables(spark, data_dir)
    return pixels.find_turbidity_plumes(tables["tsm_pixels"], tables["grids"])


def cloud_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill cloud gaps in the monthly TSM rasters, working inward from the edge of each gap."""
    return pixels.fill_cloud_gaps(Tables(spark, data_dir)["tsm_pixels"])


def tsm_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate TSM quantiles per grid and year."""
    return pixels.estimate_tsm_quantiles(Tables(spark, data_dir)["tsm_pixels"])


def turbid_extent_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly and cumulative distinct counts of turbid pixels."""
    return pixels.estimate_turbid_extent(Tables(spark, data_dir)["tsm_pixels"])


def oxygen_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model oxygen from nutrients and latitude, and report where later months fall below the prediction."""
    tables = Tables(spark, data_dir)
    return models.estimate_oxygen_shortfall(tables["nutrient_pixels"], tables["grids"])
