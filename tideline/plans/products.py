"""Path conventions and readers for the raster archive's two products.

Total suspended matter (TSM) is under ``/tsm/month/YYYY/MM/01/``, with the date in characters 5 to 12 of the
file name. Nutrients are under ``/nutrients/SOURCE/YYYY/``, with the month just before ``.nc``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions import names
from tideline.functions.dates import parse_year_month
from tideline.operators.rasters import SURFACE_BANDS
from tideline.sources import netcdf

TSM = "tsm"
TSM_NETCDF_VARIABLE = "TSM_mean"
TSM_COLLECTION = "tsm_month"
NUTRIENTS = ("no3", "po4", "o2")
HINDCAST, FORECAST = "hindcast", "forecast"
STATUS_LOADED = "loaded"
CRS = "EPSG:4326"


def is_tsm_file() -> Column:
    """Return whether ``file_path`` points to a TSM raster."""
    return _is_tsm_path() & is_netcdf_file()


def is_nutrient_file() -> Column:
    """Return whether ``file_path`` points to a nutrient raster."""
    return F.col("file_path").startswith("/nutrients/") & is_netcdf_file()


def is_netcdf_file() -> Column:
    """Return whether ``file_path`` has the NetCDF extension."""
    return F.col("file_path").endswith(".nc")


def parse_tsm_month(file_name: Column) -> Column:
    """Parse the month from a TSM file name, returning null if it is invalid."""
    return parse_year_month(file_name.substr(5, 6))


def build_tsm_path(file_name: Column) -> Column:
    """Build the archive path of a TSM file from its name."""
    return F.format_string(
        "/tsm/month/%s/%s/01/%s",
        file_name.substr(5, 4),
        file_name.substr(9, 2),
        file_name,
    )


def source() -> Column:
    """Extract the directory directly below the product directory from ``file_path``."""
    return F.split_part("file_path", F.lit("/"), F.lit(3))


def select_product_files(archive: DataFrame) -> DataFrame:
    """Select the TSM and nutrient files, adding their ``source`` directory and a nullable ``month_start``."""
    path = F.col("file_path")
    month = F.when(_is_tsm_path(), parse_tsm_month(names.base_name(path))).otherwise(
        parse_year_month(path.substr(-9, 6))
    )
    return archive.filter(is_tsm_file() | is_nutrient_file()).withColumns(
        {"source": source(), "month_start": month}
    )


def expected_variables(tsm_name: str = TSM) -> Column:
    """Return an array of the variables that a product file should contain."""
    return F.when(_is_tsm_path(), F.lit([tsm_name])).otherwise(F.lit(list(NUTRIENTS)))


def read_rasters(files: DataFrame) -> DataFrame:
    """Decode files from :func:`select_product_files` into single-band strips, averaging nutrients over the surface bands.

    The ``status`` of each file and variable is the first match among ``bad_name``, ``missing``,
    ``unreadable``, ``no_variable``, ``few_bands`` and ``loaded``.
    """
    status = (
        F.when(F.col("month_start").isNull(), "bad_name")
        .when(F.col("format") == "missing", "missing")
        .when(~netcdf.is_readable(), "unreadable")
        .when(F.col("width").isNull(), "no_variable")
        .when(~_is_tsm_path() & (F.col("n_bands") < len(SURFACE_BANDS)), "few_bands")
        .otherwise(STATUS_LOADED)
    )
    strips = netcdf.read_mean_strips(
        files, expected_variables(TSM_NETCDF_VARIABLE), len(SURFACE_BANDS)
    )
    return strips.withColumns(
        {
            "status": status,
            "variable": F.when(_is_tsm_path(), TSM).otherwise(F.col("variable")),
        }
    )


def summarize_load_status(strips: DataFrame) -> DataFrame:
    """Return one row per file and variable with its status and, if loaded, its asset name and statistics."""
    sums = F.col("sums")
    is_loaded = F.col("status") == STATUS_LOADED
    n_valid = F.sum(sums.n_valid)
    summary_exprs = {
        "asset": asset_columns()["asset"],
        "n_pixels": F.max(F.col("width").cast("long") * F.col("height")),
        "n_valid": n_valid,
        **{
            f"mean_{name}": F.try_divide(F.sum(sums[name]), n_valid)
            for name in ("value", "lon", "lat")
        },
    }
    strips_by_raster = strips.groupBy(
        "file_path", "variable", "month_start", "status", "format"
    )
    return strips_by_raster.agg(
        *[F.when(is_loaded, expr).alias(name) for name, expr in summary_exprs.items()]
    )


def filter_loaded_strips(strips: DataFrame) -> DataFrame:
    """Keep only the strips of successfully loaded rasters."""
    return strips.filter(F.col("status") == STATUS_LOADED)


def extract_surface_values(strips: DataFrame) -> DataFrame:
    """Extract the non-null pixels from the output of :func:`filter_loaded_strips`."""
    return netcdf.pixels(filter_loaded_strips(strips)).filter(
        F.col("value").isNotNull()
    )


def asset_columns() -> dict[str, Column]:
    """Derive the raster catalog columns ``collection``, ``asset`` and ``bands`` from ``file_path`` and ``variable``."""
    file_name = names.base_name("file_path")
    variable = F.col("variable")
    asset = F.when(
        _is_tsm_path(), F.concat(F.lit("TSM_"), file_name.substr(5, 8))
    ).otherwise(
        F.format_string("%s_%s_edit", names.strip_extension(file_name), variable)
    )
    collection = F.when(_is_tsm_path(), TSM_COLLECTION).otherwise(
        F.concat(variable, F.lit("_concentration"))
    )
    return {"collection": collection, "asset": asset, "bands": band_descriptors(asset)}


def band_descriptors(asset: Column) -> Column:
    """Build the raster catalog band metadata for a single-band asset."""
    band = F.struct(
        F.lit("b1").alias("id"),
        F.lit(0).alias("tileset_band_index"),
        asset.alias("tileset_id"),
        F.lit("MEAN").alias("pyramiding_policy"),
    )
    return F.array(band)


def _is_tsm_path() -> Column:
    return F.col("file_path").startswith("/tsm/")
