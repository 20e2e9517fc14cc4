"""Time series ingestion and depth profile jobs that use the archive's file headers to select which slices to read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import names
from tideline.functions.dates import utc_date
from tideline.operators.rasters import SURFACE_BANDS
from tideline.operators.tables import keep_latest
from tideline.plans import products
from tideline.plans.ingest import FULL_MONTH_SCOPE
from tideline.plans.products import (
    FORECAST,
    HINDCAST,
    STATUS_LOADED,
    NUTRIENTS,
    TSM,
    TSM_NETCDF_VARIABLE,
)
from tideline.runtime import checkpoint
from tideline.sinks.collection import RasterCollection
from tideline.sinks.tables import save
from tideline.sources import netcdf
from tideline.sources.netcdf_slices import list_slices, read_slices, read_stacks, stack

_RASTER_KEY = ["file_path", "variable", "month_start"]


def ingest_series(
    listing: DataFrame,
    collection: RasterCollection,
    block_bytes: int = netcdf.BLOCK_BYTES,
) -> DataFrame:
    """Ingest both products as monthly rasters from files that may contain multiple monthly or daily time steps.

    A record's month comes from its UTC timestamp, or from the file name for single-record files.
    Each pixel is the monthly mean of its valid surface values. Returns the ``series_rasters`` report, with the
    ``status`` of each file, variable and month: ``no_month``, ``few_bands`` or ``loaded``. Files that are unreadable
    or contain none of the expected variables are recorded in ``skipped_files``.
    """
    is_nutrient = products.is_nutrient_file()
    variable = F.col("variable")
    files = products.select_product_files(listing).filter(
        ~is_nutrient | F.col("source").isin(HINDCAST, FORECAST)
    )
    slices = list_slices(files).filter(
        F.array_contains(products.expected_variables(TSM_NETCDF_VARIABLE), variable)
    )
    is_series = F.col("n_records") > 1
    month = F.when(is_series, F.trunc(utc_date("time"), "month")).otherwise(
        F.col("month_start")
    )
    surface_slices = slices.filter(F.col("band").isin(*SURFACE_BANDS)).withColumn(
        "month_start", month
    )
    status = (
        F.when(F.col("month_start").isNull(), "no_month")
        .when(is_nutrient & (F.size("bands") < len(SURFACE_BANDS)), "few_bands")
        .otherwise(STATUS_LOADED)
    )
    stacks = checkpoint(
        stack(surface_slices).withColumns(
            {"status": status, "n_steps": F.size("records")}
        )
    )

    product_columns = {"variable": F.when(is_nutrient, variable).otherwise(TSM)}
    delivery = F.when(is_nutrient, F.col("source")).otherwise(FULL_MONTH_SCOPE)
    monthly_means = read_stacks(
        stacks.filter(F.col("status") == STATUS_LOADED), block_bytes=block_bytes
    )
    strips = collection.place(
        monthly_means.withColumns({**product_columns, "delivery": delivery})
    )
    asset_columns = products.asset_columns()
    asset_name = F.concat_ws(
        "_",
        asset_columns["asset"],
        F.when(is_series, F.date_format("month_start", "yyyyMM")),
    )
    metadata_columns = {
        **asset_columns,
        "asset": asset_name,
        "bands": products.band_descriptors(asset_name),
        "crs": F.lit(products.CRS),
    }
    collection.write(
        strips, strips.filter(netcdf.is_first_strip()).withColumns(metadata_columns)
    )

    save(
        files.join(slices, "file_path", "left_anti").select("file_path"),
        f"{collection.folder}/skipped_files",
    )
    aggregations = F.count("value").alias("n_valid"), F.avg("value").alias("mean_value")
    raster_stats = netcdf.pixels(strips).groupBy(*_RASTER_KEY).agg(*aggregations)
    report = (
        stacks.withColumns(product_columns)
        .select(*_RASTER_KEY, "status", "n_steps")
        .join(raster_stats, _RASTER_KEY, "left")
    )
    return save(report, f"{collection.folder}/series_rasters")


def compute_depth_profiles(
    listing: DataFrame,
    max_depth: float | None = None,
    bbox: Sequence[float] = (),
    block_bytes: int = netcdf.BLOCK_BYTES,
) -> DataFrame:
    """Compute nutrient statistics by tile, month and depth to show variation that the surface mean omits.

    Uses only single-month files. A forecast slice is used only if there is no matching hindcast slice. Superseded
    slices, slices deeper than ``max_depth``, and rows outside ``bbox`` are never read.
    """
    files = products.select_product_files(listing.filter(products.is_nutrient_file()))
    files = files.filter(
        F.col("source").isin(HINDCAST, FORECAST) & F.col("month_start").isNotNull()
    )
    tile = F.split_part(names.base_name("file_path"), F.lit("_"), F.lit(-2))
    monthly_slices = list_slices(files, NUTRIENTS).filter(F.col("n_records") == 1)
    slices = monthly_slices.withColumns(
        {"tile": tile, "is_final": F.col("source") == HINDCAST}
    )
    slice_keys = ["tile", "month_start", "variable", "band"]
    selected_slices = keep_latest(slices, slice_keys, ["is_final", "file_path"])
    if max_depth is not None:
        selected_slices = selected_slices.filter(F.col("depth") <= max_depth)
    values_by_depth = read_slices(selected_slices, bbox, block_bytes).groupBy(
        *slice_keys, "depth", "source"
    )
    return values_by_depth.agg(
        F.count("value").alias("n_valid"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
