"""Operators on long-format pixel tables: one row per grid, month, pixel and, optionally, band."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions import boxes
from tideline.runtime import repartition_by_key_range

PIXEL_KEYS = ["grid_id", "px", "py"]
PIXEL_MONTH_KEYS = ["grid_id", "month_start", "px", "py"]
GRID_FIELDS = ["x0", "y0", "dx", "dy", "width", "height"]

SURFACE_BANDS = (1, 2, 3, 4, 5)
"""The depth levels whose mean is a nutrient's surface value."""

NO_DATA_CEILING = -999.0
"""Providers mark missing data with this value or a lower one, such as -9.97e36."""

_BLOCK_WIDTH, _BLOCK_HEIGHT = 4, 2


def mask_no_data(value: Column | str) -> Column:
    """Cast the value to double, returning null for NaN, infinity and no-data sentinels."""
    number = (F.col(value) if isinstance(value, str) else value).cast("double")
    # Spark orders NaN above infinity, so the second condition excludes both.
    return F.when((number > NO_DATA_CEILING) & (number < float("inf")), number)


def get_latest_valid_readings(deliveries: DataFrame, variable: str) -> DataFrame:
    """Return the latest delivered value per pixel and month, dropping the row if that value is no-data.

    The pixels of each small block are pivoted into columns of one aggregation. This shuffles an eighth of the rows
    and keeps neighbours co-located, so the next aggregation can combine them before its own shuffle.
    """
    px = F.col("px")
    py = F.col("py")
    slot = F.col("slot")
    x_offset = px.bitwiseAND(_BLOCK_WIDTH - 1)
    y_offset = py.bitwiseAND(_BLOCK_HEIGHT - 1)
    latest = [
        F.max_by(variable, F.when(slot == n, F.col("delivered_at")))
        for n in range(_BLOCK_WIDTH * _BLOCK_HEIGHT)
    ]
    return (
        deliveries.withColumns(
            {
                "slot": y_offset * _BLOCK_WIDTH + x_offset,
                "px": px - x_offset,
                "py": py - y_offset,
            }
        )
        .groupBy(*PIXEL_MONTH_KEYS)
        .agg(F.array(*latest).alias("values"))
        .select(*PIXEL_MONTH_KEYS, F.posexplode("values").alias("slot", variable))
        .withColumns(
            {
                "px": px + slot % _BLOCK_WIDTH,
                "py": py + (slot / _BLOCK_WIDTH).cast("int"),
            }
        )
        .select(*PIXEL_MONTH_KEYS, mask_no_data(variable).alias(variable))
        .filter(F.col(variable).isNotNull())
    )


def compute_band_means(
    deliveries: DataFrame,
    variables: Sequence[str],
    bands: Sequence[int] = SURFACE_BANDS,
) -> DataFrame:
    """Compute each variable's mean across bands per pixel and month, using the latest delivery of each band.

    The mean is null if any band is missing or no-data. Also returns ``<variable>_bands`` (valid band count),
    ``n_arrived`` (delivered band count) and the latest ``delivered_at``. Bands are pivoted into
    columns of a single aggregation, so deduplicating revisions and averaging share one shuffle.
    """
    delivery_times = {
        band: F.when(F.col("band") == band, F.col("delivered_at")) for band in bands
    }
    aggregations = [F.max("delivered_at").alias("delivered_at")]
    aggregations.append(
        _count_non_null([F.max(delivery_times[band]) for band in bands]).alias(
            "n_arrived"
        )
    )
    for variable in variables:
        readings = [
            mask_no_data(F.max_by(variable, delivery_times[band])) for band in bands
        ]
        aggregations.append((reduce(add, readings) / len(bands)).alias(variable))
        aggregations.append(_count_non_null(readings).alias(f"{variable}_bands"))
    return (
        deliveries.filter(F.col("band").isin(*bands))
        .groupBy(*PIXEL_MONTH_KEYS)
        .agg(*aggregations)
    )


def _count_non_null(values: Sequence[Column]) -> Column:
    return reduce(add, [value.isNotNull().cast("int") for value in values])


def pixel_centre() -> dict[str, Column]:
    """Return ``lon`` and ``lat`` expressions for a pixel's centre, derived from its position and grid fields."""
    return {
        "lon": F.col("x0") + (F.col("px") + 0.5) * F.col("dx"),
        "lat": F.col("y0") + (F.col("py") + 0.5) * F.col("dy"),
    }


def georeference(pixels: DataFrame, grids: DataFrame, how: str = "left") -> DataFrame:
    """Add each pixel's centre as ``lon`` and ``lat``. They are null for an unknown grid, unless ``how`` is inner."""
    geotransform = ["x0", "y0", "dx", "dy"]
    return (
        pixels.join(grids.select("grid_id", *geotransform), "grid_id", how)
        .withColumns(pixel_centre())
        .drop(*geotransform)
    )


def explode_grids_to_blocks(grids: DataFrame, size: float) -> DataFrame:
    """Add each grid's ``extent`` and explode to one row per square block (``block_x``, ``block_y``) it overlaps."""
    x0, y0 = F.col("x0"), F.col("y0")
    y1 = y0 + F.col("height") * F.col("dy")
    extent = F.col("extent")

    def explode_block_indices(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))

    return (
        grids.withColumn(
            "extent",
            boxes.of(
                x0,
                F.least(y0, y1),
                x0 + F.col("width") * F.col("dx"),
                F.greatest(y0, y1),
            ),
        )
        .withColumn("block_x", explode_block_indices(extent.xmin, extent.xmax))
        .withColumn("block_y", explode_block_indices(extent.ymin, extent.ymax))
    )


def locate_on_grids(
    points: DataFrame, grids: DataFrame, block_size: float = 2.0
) -> DataFrame:
    """Join each point (``lon``, ``lat``) to the ``grid_id``, ``px`` and ``py`` of every pixel that contains it."""
    lon, lat = F.col("lon"), F.col("lat")
    px = F.floor((lon - F.col("x0")) / F.col("dx"))
    py = F.floor((lat - F.col("y0")) / F.col("dy"))
    return (
        points.withColumns(
            {"block_x": F.floor(lon / block_size), "block_y": F.floor(lat / block_size)}
        )
        .join(
            explode_grids_to_blocks(grids.select("grid_id", *GRID_FIELDS), block_size),
            ["block_x", "block_y"],
        )
        .filter((px >= 0) & (px < F.col("width")) & (py >= 0) & (py < F.col("height")))
        .select(
            *points.columns,
            "grid_id",
            px.cast("int").alias("px"),
            py.cast("int").alias("py"),
        )
    )


def build_mean_pyramid(
    pixels: DataFrame,
    raster_keys: Sequence[str],
    value_column: str,
    levels: int,
    n_rows: int | None = None,
) -> DataFrame:
    """Build overviews from ``level`` 1 up, with ``n_valid`` and ``mean`` per block (``block_x``, ``block_y``).

    Blocks are 2^level pixels wide, and every mean is computed from the non-null base pixels. Rows are shuffled once
    by top-level block, and all levels are then aggregated locally. Each task processes a bounded range of those
    blocks, ordered by ``raster_keys``. ``n_rows`` is the estimated pixel count; if omitted, the pixels are counted.
    """
    if levels < 1:
        raise ValueError("a pyramid needs at least one level")
    top_block_columns = {
        "_top_x": F.shiftright("px", levels),
        "_top_y": F.shiftright("py", levels),
    }
    block_columns = [
        F.call_function("shiftright", f"p{axis}", "level").alias(f"block_{axis}")
        for axis in "xy"
    ]
    base_pixels = pixels.select(*raster_keys, "px", "py", value_column).withColumns(
        top_block_columns
    )
    return (
        repartition_by_key_range(
            base_pixels,
            [*raster_keys, *top_block_columns],
            pixels.count() if n_rows is None else n_rows,
        )
        .withColumn("level", F.explode(F.lit(list(range(1, levels + 1)))))
        .groupBy(*raster_keys, *top_block_columns, "level", *block_columns)
        .agg(F.count(value_column).alias("n_valid"), F.avg(value_column).alias("mean"))
        .drop(*top_block_columns)
    )
