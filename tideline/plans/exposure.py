"""Pollution study: monthly total suspended matter (TSM) and nutrient levels over seagrass.

A zone's monthly value is the unweighted mean of the valid pixels, from any grid, whose centre lies inside or
on the boundary of its repaired geometry. Most functions here build on :func:`compute_monthly_series`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.dates import Period, month_index
from tideline.operators import layers, rasters, series
from tideline.operators.cells import CellGrid
from tideline.operators.ranking import with_group_index, top_k
from tideline.operators.raster_windows import values_in_zones
from tideline.operators.spatial_join import join_points_in_polygons
from tideline.operators.zonal import (
    ZoneIndex,
    compute_pixel_weights,
    assign_pixels_to_zones,
)
from tideline.plans import products
from tideline.plans.coverage import compute_zone_coverage
from tideline.plans.products import FORECAST, HINDCAST, NUTRIENTS, TSM
from tideline.runtime import broadcast_if_small, checkpoint, run_concurrently
from tideline.sinks.collection import RasterCollection
from tideline.sinks.tables import save, save_all, materialize_to_scratch
from tideline.sources import netcdf
from tideline.sources.tables import Tables

STUDY_PERIOD = Period(date(2012, 1, 1), date(2021, 12, 1))

_RANKING_DECIMALS = 9


@dataclass(frozen=True)
class Measurements:
    """TSM and nutrient pixel deliveries, and the grids that georeference them."""

    grids: DataFrame
    tsm: DataFrame
    nutrients: DataFrame

    @classmethod
    def from_tables(cls, tables: Tables) -> Measurements:
        """Load the measurements from a folder of input tables."""
        return cls(tables["grids"], tables["tsm_pixels"], tables["nutrient_pixels"])


def compute_monthly_series(
    zones: DataFrame, key: str, measurements: Measurements, variables: Sequence[str]
) -> DataFrame:
    """Compute the mean ``value`` per ``key``, ``variable`` and ``month_start``, counting each pixel once per key."""
    wide_dfs = _compute_product_means(zones, key, measurements, variables)
    long_dfs = [
        df.unpivot([key, "month_start"], None, "variable", "value") for df in wide_dfs
    ]
    return reduce(DataFrame.unionByName, long_dfs).filter(F.col("value").isNotNull())


def _compute_product_means(
    zones: DataFrame, key: str, measurements: Measurements, variables: Sequence[str]
) -> list[DataFrame]:
    """Return a DataFrame of monthly means for each required product, with one column per variable."""
    index = ZoneIndex(
        assign_pixels_to_zones(zones.select(key, "geometry"), measurements.grids)
    )
    readings = {}
    if TSM in variables:
        readings[(TSM,)] = rasters.get_latest_valid_readings(
            index.narrow(measurements.tsm), TSM
        )
    if nutrients := tuple(variable for variable in variables if variable != TSM):
        readings[nutrients] = rasters.compute_band_means(
            index.narrow(measurements.nutrients), nutrients
        )
    return [
        index.attach(pixels)
        .groupBy(key, "month_start")
        .agg(*[F.avg(name).alias(name) for name in names])
        for names, pixels in readings.items()
    ]


def compute_tsm_statistics(zones: DataFrame, measurements: Measurements) -> DataFrame:
    """Compute ``n_pixels``, ``mean_tsm``, ``min_tsm`` and ``max_tsm`` for each zone and month with readings."""
    index = ZoneIndex(
        assign_pixels_to_zones(zones.select("zone_id", "geometry"), measurements.grids)
    )
    readings = index.attach(
        rasters.get_latest_valid_readings(index.narrow(measurements.tsm), TSM)
    )
    return readings.groupBy("zone_id", "month_start").agg(
        F.count("*").alias("n_pixels"),
        F.avg(TSM).alias("mean_tsm"),
        F.min(TSM).alias("min_tsm"),
        F.max(TSM).alias("max_tsm"),
    )


def compute_tsm_series(zones: DataFrame, measurements: Measurements) -> DataFrame:
    """Compute ``mean_tsm`` for each zone and month with readings."""
    return compute_tsm_statistics(zones, measurements).select(
        "zone_id", "month_start", "mean_tsm"
    )


def compute_dense_tsm_statistics(
    zones: DataFrame, measurements: Measurements, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return :func:`compute_tsm_statistics` for every zone and month of a period, including those without readings."""
    zone_months = zones.select(
        "zone_id", F.explode(period.months()).alias("month_start"), "iso3"
    )
    statistics = compute_tsm_statistics(zones, measurements).filter(period.holds())
    return zone_months.join(statistics, ["zone_id", "month_start"], "left").fillna(
        {"n_pixels": 0}
    )


def compute_zone_trends(
    zones: DataFrame, measurements: Measurements, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Fit a linear trend for each zone and variable."""
    values = compute_monthly_series(zones, "zone_id", measurements, [TSM, *NUTRIENTS])
    return series.linear_trend(values, ["zone_id", "variable"], "value", period)


def compute_scatter_points(
    zones: DataFrame, measurements: Measurements, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the monthly values per zone and variable, each with the ``fitted`` value from its trend line."""
    values = compute_monthly_series(
        zones, "zone_id", measurements, [TSM, *NUTRIENTS]
    ).filter(period.holds())
    month = period.elapsed()
    series_window = Window.partitionBy("zone_id", "variable")
    intercept, slope = (
        regr_fn("value", month).over(series_window)
        for regr_fn in (F.regr_intercept, F.regr_slope)
    )
    return values.withColumn("fitted", intercept + slope * month)


def rank_pollution_priorities(
    zones: DataFrame,
    measurements: Measurements,
    output: str,
    period: Period = STUDY_PERIOD,
    top_n: int = 10,
    variables: Sequence[str] = (TSM, "no3"),
) -> DataFrame:
    """Return the ``top_n`` zones with the steepest rising trend per variable and country.

    Saves the ``monthly_series``, the ``trends`` of all zones, and the ``zones_without_pixels``.
    """
    zone_countries = zones.select("zone_id", "iso3")
    values = compute_monthly_series(zones, "zone_id", measurements, variables).filter(
        period.holds()
    )
    values = save(values, f"{output}/monthly_series")
    fitted = series.linear_trend(values, ["zone_id", "variable"], "value", period).join(
        zone_countries, "zone_id"
    )
    unmeasured = zone_countries.join(
        values.select("zone_id").distinct(), "zone_id", "left_anti"
    )
    trends, _ = save_all(
        output,
        trends=fitted.withColumnRenamed("mean", "mean_level"),
        zones_without_pixels=unmeasured,
    )
    ranked = top_k(
        trends.filter(_rounded_slope() > 0),
        ["variable", "iso3"],
        _slope_desc_order(),
        top_n,
        "priority",
    )
    return ranked.select(
        "variable", "zone_id", "iso3", "priority", "slope", "n_months", "mean_level"
    )


def rank_unprotected_rising_zones(
    zones: DataFrame,
    measurements: Measurements,
    mpa: DataFrame,
    ebsa: DataFrame,
    period: Period = STUDY_PERIOD,
    max_protected_frac: float = 0.5,
) -> DataFrame:
    """Rank zones with rising TSM and a protected fraction below ``max_protected_frac`` within each country."""
    trends, coverage = run_concurrently(
        zones.sparkSession,
        lambda: checkpoint(
            series.linear_trend(
                compute_tsm_series(zones, measurements), ["zone_id"], "mean_tsm", period
            )
        ),
        lambda: checkpoint(compute_zone_coverage(zones, mpa, ebsa)),
    )
    at_risk = (
        zones.join(trends.filter(_rounded_slope() > 0), "zone_id")
        .join(
            coverage.filter(
                F.round("protected_frac", _RANKING_DECIMALS) < max_protected_frac
            ),
            "zone_id",
        )
        .select("zone_id", "iso3", "slope", "protected_frac", "ebsa_frac")
    )
    ranked = with_group_index(
        at_risk, ["iso3"], _slope_desc_order(), "priority", start=1
    )
    return ranked.withColumn("priority", F.col("priority").cast("int"))


def _rounded_slope() -> Column:
    """Round the slope so that floating-point summation order cannot change a ranking."""
    return F.round("slope", _RANKING_DECIMALS)


def _slope_desc_order() -> list[Column]:
    return [_rounded_slope().desc(), F.col("zone_id")]


def compute_country_yearly_means(
    zones: DataFrame, measurements: Measurements
) -> DataFrame:
    """Average the monthly values per country, variable and year, and add the year-over-year ``change``."""
    values = compute_monthly_series(
        zones.filter(F.col("iso3").isNotNull()), "iso3", measurements, [TSM, *NUTRIENTS]
    )
    prev_year_window = (
        Window.partitionBy("iso3", "variable").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        values.groupBy("iso3", "variable", F.year("month_start").alias("year"))
        .agg(
            F.count("*").cast("int").alias("n_months"),
            F.avg("value").alias("mean_value"),
        )
        .withColumn(
            "change", F.col("mean_value") - F.max("mean_value").over(prev_year_window)
        )
    )


def compute_weighted_nutrients(
    zones: DataFrame, measurements: Measurements
) -> DataFrame:
    """Compute monthly nutrient means per zone, weighting pixels by overlap area so that tiny zones also get values."""
    index = ZoneIndex(
        compute_pixel_weights(zones.select("zone_id", "geometry"), measurements.grids)
    )

    def build_stats_struct(variable: str) -> Column:
        return F.struct(
            F.lit(variable).alias("variable"),
            F.count(variable).alias("n_pixels"),
            _sum_valid_weights(variable).alias("covered_area"),
            _weighted_mean(variable).alias("mean_value"),
        )

    return (
        index.attach(
            rasters.compute_band_means(index.narrow(measurements.nutrients), NUTRIENTS)
        )
        .groupBy("zone_id", "month_start")
        .agg(F.array(*map(build_stats_struct, NUTRIENTS)).alias("figures"))
        .select("zone_id", "month_start", F.inline("figures"))
        .filter(F.col("n_pixels") > 0)
        .select(
            "zone_id",
            "variable",
            "month_start",
            "n_pixels",
            "covered_area",
            "mean_value",
        )
    )


def compute_bed_exposure(
    beds: DataFrame, measurements: Measurements, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the area-weighted TSM mean and trend per seagrass bed. Duplicate geometries are processed once."""
    unique_geometries = checkpoint(
        layers.deduplicate_geometries(beds, "fid").withColumnRenamed("fid", "shape_id")
    )
    index = ZoneIndex(
        compute_pixel_weights(
            unique_geometries.select("shape_id", "geometry"), measurements.grids
        )
    )
    readings = index.attach(
        rasters.get_latest_valid_readings(index.narrow(measurements.tsm), TSM)
    )
    values = readings.groupBy("shape_id", "month_start").agg(
        _weighted_mean(TSM).alias("value")
    )
    trends = series.linear_trend(values, ["shape_id"], "value", period)
    return (
        beds.select("fid", "iso3", layers.geometry_key())
        .join(unique_geometries.join(trends, "shape_id"), "shape_key", "left")
        .select("fid", "iso3", "n_months", F.col("mean").alias("mean_tsm"), "slope")
        .fillna({"n_months": 0})
    )


def _sum_valid_weights(variable: str) -> Column:
    return F.sum(F.when(F.col(variable).isNotNull(), F.col("weight")))


def _weighted_mean(variable: str) -> Column:
    return F.sum(F.col(variable) * F.col("weight")) / _sum_valid_weights(variable)


def series_from_files(zones: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute monthly means per zone, source and variable directly from the archive.

    A tile's cell centres repeat every month, so they are deduplicated before the spatial join.
    """
    strips = materialize_to_scratch(
        products.read_rasters(products.select_product_files(archive)).filter(
            F.col("status") == products.STATUS_LOADED
        )
    )
    axes = strips.select("lons", "lats").distinct()
    centres = axes.select(F.explode("lons").alias("lon"), "lats").select(
        "lon", F.explode("lats").alias("lat")
    )
    return (
        products.extract_surface_values(strips)
        .join(_map_centres_to_zones(centres, zones), ["lon", "lat"])
        .groupBy("zone_id", "source", "variable", "month_start")
        .agg(F.count("*").alias("n_pixels"), F.avg("value").alias("mean_value"))
    )


def series_from_blocks(zones: DataFrame, listing: DataFrame) -> DataFrame:
    """Like :func:`series_from_files`, for listed files of any size. Only pixel rows that overlap the zones are read."""
    files = products.select_product_files(listing).filter(
        F.col("month_start").isNotNull()
    )
    is_tsm = F.col("variable") == products.TSM_NETCDF_VARIABLE
    n_bands = len(rasters.SURFACE_BANDS)
    variables = products.expected_variables(products.TSM_NETCDF_VARIABLE)
    complete_rasters = netcdf.read_axes(files, variables).filter(
        is_tsm | (F.col("n_bands") >= n_bands)
    )
    raster_metadata = complete_rasters.select(
        "location", "source", "variable", "month_start", "lons", "lats"
    )
    return (
        values_in_zones(raster_metadata, zones.select("zone_id", "geometry"), n_bands)
        .groupBy(
            "zone_id",
            "source",
            F.when(is_tsm, TSM).otherwise(F.col("variable")).alias("variable"),
            "month_start",
        )
        .agg(F.count("*").alias("n_pixels"), F.avg("value").alias("mean_value"))
    )


def series_from_collection(
    zones: DataFrame, collection: RasterCollection, period: Period | None = None
) -> DataFrame:
    """Compute the monthly mean ``value`` and ``n_values`` per zone and variable, regardless of ingestion mode.

    Only the period's partitions are scanned: once for the cell centres and once for the values.
    """
    return series_from_pixels(
        zones, collection.pixels().filter(period.holds() if period else F.lit(True))
    )


def series_from_pixels(zones: DataFrame, stored_pixels: DataFrame) -> DataFrame:
    """Like :func:`series_from_collection`, for any set of complete months of a collection's pixels.

    A forecast value is used only if there is no hindcast value for the same variable, month and cell centre.
    """
    pixels = stored_pixels.filter(F.col("value").isNotNull())
    zone_lookup = _map_centres_to_zones(pixels.select("lon", "lat").distinct(), zones)
    # If the lookup is too large to broadcast, the join sorts the pixels, so reduce their paths to a flag first:
    # true for the hindcast, false for the forecast, and null for values that belong to neither.
    is_modelled = (F.col("variable") != TSM) & products.source().isin(
        HINDCAST, FORECAST
    )
    flagged = pixels.withColumn(
        "is_hindcast", F.when(is_modelled, products.source() == HINDCAST)
    )
    zone_pixels = flagged.join(zone_lookup, ["lon", "lat"])
    is_hindcast = F.col("is_hindcast")
    group_keys = ["zone_id", "variable", "month_start"]
    partial_sums = zone_pixels.groupBy(
        *group_keys,
        *[F.when(is_hindcast.isNotNull(), F.col(axis)) for axis in ("lon", "lat")],
    ).agg(
        F.bool_or(is_hindcast).alias("settled"),
        *[
            F.struct(F.count(value).alias("n"), F.sum(value).alias("total")).alias(name)
            for name, value in {
                "every": F.col("value"),
                "final": F.when(is_hindcast, F.col("value")),
            }.items()
        ],
    )
    preferred = F.when(F.col("settled"), F.col("final")).otherwise(F.col("every"))
    n_values = F.sum(preferred.n)
    return partial_sums.groupBy(*group_keys).agg(
        n_values.alias("n_values"), (F.sum(preferred.total) / n_values).alias("value")
    )


def trends_from_collection(
    zones: DataFrame,
    collection: RasterCollection,
    output: str,
    period: Period | None = None,
) -> DataFrame:
    """Compute the mean level and monthly ``slope`` for each zone and variable with data. Saves the ``monthly_series``."""
    values = save(
        series_from_collection(zones, collection, period), f"{output}/monthly_series"
    )
    aggregates = {
        "n_months": F.count("*").cast("int"),
        "n_values": F.sum("n_values"),
        "mean_level": F.avg("value"),
        "slope": F.regr_slope("value", month_index("month_start")),
    }
    trends = values.groupBy("zone_id", "variable").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return trends.join(zones, "zone_id").select(
        "zone_id", "variable", "iso3", *aggregates
    )


def _map_centres_to_zones(centres: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a lookup from ``lon`` and ``lat`` to the ``zone_id`` of every containing zone, for joining to pixels."""
    grid = CellGrid.fit(zones)
    pieces = grid.cut(zones.select("zone_id", "geometry"))
    return broadcast_if_small(
        checkpoint(
            join_points_in_polygons(centres, pieces, grid, x="lon", y="lat").distinct()
        )
    )


def find_turbid_periods(
    tsm: DataFrame, threshold: float = 5.0, min_months: int = 3
) -> DataFrame:
    """Find runs of at least ``min_months`` consecutive months above the threshold in :func:`compute_tsm_series` output."""
    return (
        series.with_run_id(tsm.filter(F.col("mean_tsm") > threshold), ["zone_id"])
        .groupBy("zone_id", "run")
        .agg(
            *series.run_span_aggregates(),
            F.avg("mean_tsm").alias("mean_tsm"),
            F.max("mean_tsm").alias("peak_tsm"),
            F.min(F.struct(-F.col("mean_tsm"), "month_start")).month_start.alias(
                "peak_month"
            ),
        )
        .filter(F.col("n_months") >= min_months)
        .drop("run")
    )


def correlate_tsm_with_nitrate(
    zones: DataFrame, measurements: Measurements, max_lag: int = 3
) -> DataFrame:
    """Compute the correlation between nitrate and TSM per zone and lag, with nitrate leading."""
    tsm, nitrate = _compute_product_means(zones, "zone_id", measurements, [TSM, "no3"])
    return series.lagged_correlation(nitrate, "no3", tsm, TSM, ["zone_id"], max_lag)
