"""Pixel-level analyses that do not depend on seagrass zones.

A pixel's *reading* for a month comes from its latest delivery. A later no-data value invalidates an earlier value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.dates import Period, utc_date
from tideline.operators import neighbourhood, rasters
from tideline.operators.rasters import PIXEL_KEYS, PIXEL_MONTH_KEYS
from tideline.operators.series import linear_trend
from tideline.operators.zonal import ZoneIndex, assign_pixels_to_zones
from tideline.plans.exposure import STUDY_PERIOD, Measurements
from tideline.plans.products import NUTRIENTS, TSM
from tideline.plans.protection import FULL, PARTIAL, is_full

TURBIDITY_THRESHOLD = 10.0
"""The total suspended matter (TSM) concentration, in g/m3, above which water is considered turbid."""


def compute_surface_nutrients(deliveries: DataFrame, grids: DataFrame) -> DataFrame:
    """Return the centre, valid surface band count and mean (null unless all are valid) per pixel, month and nutrient."""
    nutrient_structs = [
        F.struct(
            F.lit(name).alias("variable"),
            F.col(f"{name}_bands").alias("n_bands"),
            F.col(name).alias("value"),
        )
        for name in NUTRIENTS
    ]
    georeferenced = rasters.georeference(
        rasters.compute_band_means(deliveries, NUTRIENTS), grids
    )
    unpivoted = georeferenced.select(
        *PIXEL_MONTH_KEYS, "lon", "lat", F.inline(F.array(*nutrient_structs))
    )
    return unpivoted.select(
        *PIXEL_MONTH_KEYS, "variable", "lon", "lat", "n_bands", "value"
    )


def build_tsm_pyramid(deliveries: DataFrame, levels: int = 4) -> DataFrame:
    """Build a pyramid of mean-resampled overviews for each monthly TSM raster."""
    readings = rasters.get_latest_valid_readings(deliveries, TSM)
    pyramid = rasters.build_mean_pyramid(
        readings, ["grid_id", "month_start"], TSM, levels, deliveries.count()
    )
    return pyramid.withColumnRenamed("mean", "mean_tsm")


def audit_deliveries(
    deliveries: DataFrame, grids: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count duplicate, superseded, no-data and valid rows per TSM grid and month, and report the delay in days.

    During the scan, each delivery is aggregated into two 64-bit masks per 8x8 pixel block: one for pixels
    present and one for valid pixels. Only these aggregates are shuffled, and pixels are counted with ``bit_count``.
    """
    block_keys = ["grid_id", "month_start", "block_x", "block_y"]
    bit_index = F.pmod("py", F.lit(8)) * 8 + F.pmod("px", F.lit(8))
    pixel_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    newer_deliveries_window = (
        Window.partitionBy(*block_keys)
        .orderBy(F.desc("delivered_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    masks = (
        deliveries.filter(period.holds())
        .withColumns(
            {"block_x": F.shiftright("px", 3), "block_y": F.shiftright("py", 3)}
        )
        .groupBy(*block_keys, "delivered_at")
        .agg(
            F.count("*").alias("rows"),
            F.bit_or(pixel_bit).alias("held"),
            F.bit_or(
                F.when(rasters.mask_no_data(TSM).isNotNull(), pixel_bit).otherwise(0)
            ).alias("valid"),
        )
        .withColumn(
            "revised",
            F.coalesce(F.bit_or("held").over(newer_deliveries_window), F.lit(0)),
        )
    )
    present_mask = F.col("held")
    latest_mask = present_mask.bitwiseAND(F.bitwise_not("revised"))
    count_aggs = {
        "n_rows": F.sum("rows"),
        "n_repeats": F.sum(F.col("rows") - F.bit_count(present_mask)),
        "n_superseded": F.sum(F.bit_count(present_mask.bitwiseAND(F.col("revised")))),
        "n_nodata": F.sum(F.bit_count(latest_mask.bitwiseAND(F.bitwise_not("valid")))),
        "n_valid": F.sum(F.bit_count(latest_mask.bitwiseAND(F.col("valid")))),
    }
    delay = F.datediff(
        utc_date(F.min("delivered_at")), F.add_months("month_start", 1)
    ).alias("delay_days")
    monthly_stats = masks.groupBy("grid_id", "month_start").agg(
        *[expr.alias(name) for name, expr in count_aggs.items()], delay
    )
    expected_months = grids.filter(F.col("product") == "tsm").select(
        "grid_id", F.explode(period.months()).alias("month_start")
    )
    return expected_months.join(
        monthly_stats, ["grid_id", "month_start"], "left"
    ).fillna(0, list(count_aggs))


def build_trend_map(
    deliveries: DataFrame, grids: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the mean and linear trend of TSM for each observed pixel."""
    trends = linear_trend(
        rasters.get_latest_valid_readings(deliveries, TSM), PIXEL_KEYS, TSM, period
    )
    return rasters.georeference(trends, grids).select(
        *PIXEL_KEYS, "lon", "lat", "n_months", F.col("mean").alias("mean_tsm"), "slope"
    )


def resample_tsm_to_nutrient_grids(measurements: Measurements) -> DataFrame:
    """Average the high-resolution TSM readings per coarse nutrient pixel and join that pixel's nitrate value."""
    readings = rasters.georeference(
        rasters.get_latest_valid_readings(measurements.tsm, TSM),
        measurements.grids,
        "inner",
    )
    nutrient_grids = measurements.grids.filter(F.col("product") == "nutrient")
    nitrate = rasters.compute_band_means(measurements.nutrients, ["no3"]).select(
        *PIXEL_MONTH_KEYS, "no3"
    )
    return (
        rasters.locate_on_grids(readings.drop(*PIXEL_KEYS), nutrient_grids)
        .groupBy(*PIXEL_MONTH_KEYS)
        .agg(F.count("*").alias("n_tsm"), F.avg(TSM).alias("mean_tsm"))
        .join(nitrate, PIXEL_MONTH_KEYS, "left")
        .select(*PIXEL_KEYS, "month_start", "n_tsm", "mean_tsm", "no3")
    )


def compute_tsm_by_protection(
    deliveries: DataFrame, grids: DataFrame, mpa: DataFrame
) -> DataFrame:
    """Aggregate TSM by year and protection level (full, partial or none), using the protected areas in effect that year."""
    protected_areas = mpa.select(
        is_full().alias("full"),
        F.coalesce("status_yr", F.lit(0)).alias("since"),
        "geometry",
    )
    protection_start_years = (
        assign_pixels_to_zones(protected_areas, grids)
        .groupBy(*PIXEL_KEYS)
        .agg(
            F.min(F.when(F.col("full"), F.col("since"))).alias("full_since"),
            F.min("since").alias("any_since"),
        )
    )
    year = F.col("year")
    pixel_years = (
        rasters.get_latest_valid_readings(deliveries, TSM)
        .groupBy(*PIXEL_KEYS, F.year("month_start").alias("year"))
        .agg(
            F.count("*").alias("readings"),
            F.sum(TSM).alias("total"),
            F.count_if(F.col(TSM) > TURBIDITY_THRESHOLD).alias("turbid"),
        )
        .join(grids, "grid_id", "left_semi")
    )
    protection = (
        F.when(F.col("full_since") <= year, FULL)
        .when(F.col("any_since") <= year, PARTIAL)
        .otherwise("none")
    )
    return (
        ZoneIndex(protection_start_years)
        .attach(pixel_years, "left")
        .groupBy(year, protection.alias("protection"))
        .agg(
            F.sum("readings").alias("n_readings"),
            F.count("*").alias("n_pixels"),
            (F.sum("total") / F.sum("readings")).alias("mean_tsm"),
            (F.sum("turbid") / F.sum("readings")).alias("share_above_10"),
        )
    )


def find_turbidity_plumes(
    deliveries: DataFrame,
    grids: DataFrame,
    threshold: float = TURBIDITY_THRESHOLD,
    cells_per_degree: int = 32,
) -> DataFrame:
    """Find each month's connected components of turbid water on a global raster that combines all grids."""
    turbid_readings = rasters.georeference(
        rasters.get_latest_valid_readings(deliveries, TSM).filter(
            F.col(TSM) > threshold
        ),
        grids,
        "inner",
    )
    cell_coords = [
        F.floor(F.col(axis) * cells_per_degree).alias(name)
        for axis, name in (("lon", "cell_x"), ("lat", "cell_y"))
    ]
    cells = turbid_readings.groupBy("month_start", *cell_coords).agg(
        F.max(TSM).alias(TSM)
    )
    return neighbourhood.connected_patches(cells, TSM).withColumnsRenamed(
        {"mean": "mean_tsm", "peak": "peak_tsm"}
    )


def fill_cloud_gaps(deliveries: DataFrame, iterations: int = 5) -> DataFrame:
    """Return every cloud gap in the TSM rasters, with its imputed value and the iteration that filled it, if any."""
    filled = neighbourhood.fill_gaps(
        rasters.get_latest_valid_readings(deliveries, TSM), TSM, iterations
    )
    return filled.withColumnsRenamed({"step": "fill_round", "value": "filled_tsm"})


def estimate_tsm_quantiles(
    deliveries: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate TSM percentiles per grid and year, using mergeable sketches of bounded size."""
    estimates = F.percentile_approx(
        TSM, [percent / 100 for percent in percentiles], round(1 / rank_error)
    )
    return (
        rasters.get_latest_valid_readings(deliveries, TSM)
        .groupBy("grid_id", F.year("month_start").alias("year"))
        .agg(
            F.count("*").alias("n_valid"),
            *[
                estimates[i].alias(f"p{percent}")
                for i, percent in enumerate(percentiles)
            ],
        )
    )


def estimate_turbid_extent(
    deliveries: DataFrame, threshold: float = TURBIDITY_THRESHOLD
) -> DataFrame:
    """Estimate yearly and cumulative distinct counts of turbid pixels, using HyperLogLog sketches with 0.4% error."""
    yearly_sketches = (
        rasters.get_latest_valid_readings(deliveries, TSM)
        .filter(F.col(TSM) > threshold)
        .groupBy(F.year("month_start").alias("year"))
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg(F.xxhash64(*PIXEL_KEYS), 16).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per year.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("year"))
    return yearly_sketches.select(
        "year",
        "n_readings",
        F.hll_sketch_estimate("sketch").alias("pixels_in_year"),
        F.hll_sketch_estimate(cumulative_sketch).alias("pixels_so_far"),
    )
