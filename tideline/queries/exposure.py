"""Entry points for seagrass pollution exposure: zonal time series, trends and priority zones."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tideline.functions.dates import Period
from tideline.operators import rasters, series
from tideline.operators.zonal import assign_pixels_to_zones
from tideline.plans import archive, exposure, ingest, models, releases, studies
from tideline.plans.exposure import STUDY_PERIOD, Measurements
from tideline.plans.monitoring import ZoneSeriesTable
from tideline.runtime import new_scratch_path
from tideline.sinks.collection import RasterCollection
from tideline.sources.listing import list_files
from tideline.sources.tables import Tables

_RELEASE_CUTOFF = datetime(2021, 1, 1, tzinfo=UTC)


def pollution_exposure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_month: date = STUDY_PERIOD.first,
    last_month: date = STUDY_PERIOD.last,
    list_length: int = 10,
) -> DataFrame:
    """Return each country's zones with the fastest rise in total suspended matter (TSM) and nitrate.

    The date range defaults to the ten-year study period.
    """
    period = Period(first_month, last_month)
    output = output or new_scratch_path(spark)
    return exposure.rank_pollution_priorities(
        *_load_inputs(spark, data_dir), output, period, list_length
    )


def pollution_study_from_collection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    collection: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Compute each zone's monthly series and trend from a stored collection.

    If no collection is given, the archive is first ingested into a new one.
    """
    if (first_month is None) != (last_month is None):
        raise ValueError("give both the first and the last month, or neither")
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark)
    raster_collection = RasterCollection(spark, collection or f"{output}/collection")
    if not collection:
        ingest.ingest_archive(tables.spread("raster_files"), raster_collection)
    period = Period(first_month, last_month) if first_month else None
    return exposure.trends_from_collection(
        tables.spread("seagrass_zones"), raster_collection, output, period
    )


def zonal_series_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    collection: str | None = None,
) -> DataFrame:
    """Refresh each zone's stored monthly series from a collection's latest release, reading only changed months.

    If no collection is given, the pixel table is published as of the start of 2021 and then in full,
    and the series is refreshed after each release.
    """
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark)
    raster_collection = RasterCollection(spark, collection or f"{output}/collection")
    series_table = ZoneSeriesTable(spark, f"{output}/series")
    zones = tables.spread("seagrass_zones")
    if not collection:
        series_table.refresh(
            zones,
            releases.publish_tsm(
                tables["tsm_pixels"],
                tables["grids"],
                raster_collection,
                _RELEASE_CUTOFF,
            ),
        )
        releases.publish_tsm(tables["tsm_pixels"], tables["grids"], raster_collection)
    return series_table.refresh(zones, raster_collection.at())


def zone_study_from_gis_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zone_folder: str | None = None,
) -> DataFrame:
    """Publish a single zone layer from GeoPackages and compute each zone's ten-year TSM and nitrate trends."""
    tables = Tables(spark, data_dir)
    files = zone_folder or tables["source_files"]
    return studies.run_zone_study(
        spark,
        files,
        Measurements.from_tables(tables),
        output or new_scratch_path(spark),
    )


def zone_pixel_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pixels assigned to each seagrass zone, across all grids."""
    zones, measurements = _load_inputs(spark, data_dir)
    assigned = assign_pixels_to_zones(
        zones.select("zone_id", "geometry"), measurements.grids
    )
    georeferenced = assigned.join(measurements.grids, "grid_id").withColumns(
        rasters.pixel_centre()
    )
    return georeferenced.select("zone_id", *rasters.PIXEL_KEYS, "product", "lon", "lat")


def zonal_mean_tsm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten-year monthly TSM series for every zone."""
    return exposure.compute_dense_tsm_statistics(*_load_inputs(spark, data_dir))


def zonal_weighted_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute area-weighted monthly nutrient means per zone, so zones smaller than a pixel also get values."""
    return exposure.compute_weighted_nutrients(*_load_inputs(spark, data_dir))


def zonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten-year linear trend of TSM and each nutrient for every zone."""
    return exposure.compute_zone_trends(*_load_inputs(spark, data_dir)).drop("mean")


def zonal_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data: the monthly means and trend line for each zone and variable."""
    return exposure.compute_scatter_points(*_load_inputs(spark, data_dir))


def zonal_series_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly zonal means directly from the NetCDF archive, without loading a collection first."""
    tables = Tables(spark, data_dir)
    return exposure.series_from_files(
        tables.spread("seagrass_zones"), tables.spread("raster_files")
    )


def zonal_series_from_blocks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Compute monthly zonal means, reading only the pixel rows that intersect the zones.

    ``folder`` defaults to a new mirror of the archive table.
    """
    tables = Tables(spark, data_dir)
    folder = (
        folder
        or archive.mirror_archive(
            spark, tables.spread("raster_files"), output or new_scratch_path(spark)
        ).files_folder
    )
    return exposure.series_from_blocks(
        tables.spread("seagrass_zones"), list_files(spark, folder, "*.nc")
    )


def country_annual_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual mean pollution over each country's seagrass and its year-over-year change."""
    return exposure.compute_country_yearly_means(*_load_inputs(spark, data_dir))


def bed_tsm_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TSM level and trend for each seagrass bed."""
    tables = Tables(spark, data_dir)
    return exposure.compute_bed_exposure(
        tables["seagrass"], Measurements.from_tables(tables)
    )


def zonal_seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's monthly TSM anomalies relative to its seasonal baseline, along with a smoothed series."""
    return series.seasonal_anomalies(
        _tsm_series(spark, data_dir), ["zone_id"], "mean_tsm"
    )


def zonal_robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's seasonal Kendall TSM trend, which is robust to seasonality and outliers such as storms."""
    return series.seasonal_kendall(
        _tsm_series(spark, data_dir), ["zone_id"], "mean_tsm"
    )


def exceedance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a zone was turbid for at least three consecutive months."""
    return exposure.find_turbid_periods(_tsm_series(spark, data_dir))


def tsm_nitrate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate TSM with nitrate for each zone, with TSM lagging by zero to three months."""
    return exposure.correlate_tsm_with_nitrate(*_load_inputs(spark, data_dir))


def unprotected_rising_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the zones that have rising TSM and are mostly unprotected."""
    tables = Tables(spark, data_dir)
    return exposure.rank_unprotected_rising_zones(
        *_load_inputs(spark, data_dir), tables.spread("mpa"), tables.spread("ebsa")
    )


def zone_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the zones into four seasonal turbidity regimes."""
    return models.cluster_by_seasonality(_tsm_series(spark, data_dir))


def zonal_tsm_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each zone's trend and seasonality, and forecast its TSM one year ahead."""
    return models.forecast_next_year(_tsm_series(spark, data_dir))


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Measurements]:
    tables = Tables(spark, data_dir)
    return tables.spread("seagrass_zones"), Measurements.from_tables(tables)


def _tsm_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.compute_tsm_series(*_load_inputs(spark, data_dir))
