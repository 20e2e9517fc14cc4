"""Incrementally update tables from streams of late, duplicate and revised pixel deliveries.

A month may be revised years later, so no watermark could safely evict state. State is therefore
stored in tables partitioned by month and map tile rather than in executor memory, and each micro-batch
reads and rewrites only the partitions it affects.
"""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tideline import paths
from tideline.operators import rasters
from tideline.operators.rasters import PIXEL_KEYS, PIXEL_MONTH_KEYS, SURFACE_BANDS
from tideline.operators.zonal import ZoneIndex, assign_pixels_to_zones
from tideline.plans.pixels import TURBIDITY_THRESHOLD
from tideline.plans.products import NUTRIENTS, TSM
from tideline.sinks.tables import (
    rebalance_for_write,
    build_partition_filter,
    load,
    replace_partitions,
    upsert,
)
from tideline.sources.tables import SCHEMAS
from tideline.streaming.batches import start_foreach_batch_query

TILE_SIZE_PIXELS = 1024
GRIDS_PER_TILE = 16

_PARTITION_COLUMNS = ("month_start", "tile")
_LEAST_GRID_PERIOD, _LEAST_SQUARE_PERIOD = 4, 2


class _DeliveryJob(ABC):
    """Base class for jobs that update the tables under ``folder`` on each micro-batch.

    The map is divided into square blocks ``tile_pixels`` pixels wide, each shared by ``grids_per_tile`` grids
    with consecutive IDs. Regional grids and coastlines fill blocks sparsely, so block indices are taken modulo
    a period, and blocks with the same resulting indices are stored as one tile. The periods are fitted to the
    first batch and persisted in ``tiling.json``, so the tile count scales with the rows per month rather than
    the number of grids. ``tile_pixels`` and ``grids_per_tile`` must not change for a given folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tile_pixels: int = TILE_SIZE_PIXELS,
        grids_per_tile: int = GRIDS_PER_TILE,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._tile_sizes = {
            "grid_id": grids_per_tile,
            "px": tile_pixels,
            "py": tile_pixels,
        }
        self._tiling = f"{folder}/tiling.json"

    def start(
        self, deliveries: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of deliveries; see :func:`start_foreach_batch_query`."""
        return start_foreach_batch_query(
            deliveries, lambda batch, _: self.apply(batch), self._folder, interval
        )

    @abstractmethod
    def apply(self, deliveries: DataFrame) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def _upsert(self, table: str, deliveries: DataFrame, keys: list[str]) -> Column:
        path = f"{self._folder}/{table}"
        if not paths.exists(self._spark, self._tiling):
            # Tile assignments must be stable, so never add periods to a table created without them.
            periods = (
                {} if paths.exists(self._spark, path) else self._fit_periods(deliveries)
            )
            paths.create_once(self._spark, self._tiling, json.dumps(periods))
        tiled_deliveries = self._tiled(deliveries)
        return upsert(
            tiled_deliveries,
            path,
            [*keys, "tile"],
            ["delivered_at"],
            _PARTITION_COLUMNS,
            few_repeats=True,
            split_by=PIXEL_KEYS,
        )

    def _revise(self, table: str, deliveries: DataFrame, keys: list[str]) -> DataFrame:
        """Upsert deliveries and return all current rows in the affected partitions."""
        partition_filter = self._upsert(table, deliveries, keys)
        return self._read(table, self._tiled(deliveries).schema).filter(
            partition_filter
        )

    def _replace(
        self,
        table: str,
        df: DataFrame,
        partition_columns: Sequence[str] = _PARTITION_COLUMNS,
    ) -> None:
        replace_partitions(
            rebalance_for_write(df, partition_columns),
            f"{self._folder}/{table}",
            partition_columns,
        )

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return load(self._spark, f"{self._folder}/{table}", schema)

    def _fit_periods(self, deliveries: DataFrame) -> dict[str, int]:
        """Choose periods so that each tile of the largest month has about as many rows as one full block."""
        block_size = self._tile_sizes["px"]
        in_origin_block = F.greatest("px", "py") < block_size
        monthly_counts = deliveries.groupBy("month_start").agg(
            F.count_if(in_origin_block), F.count_if(~in_origin_block)
        )
        max_origin_rows, max_other_rows = (
            monthly_counts.toDF("month_start", "near", "far")
            .agg(F.max("near"), F.max("far"))
            .fillna(0)
            .first()
        )
        spatial_period = max(
            _LEAST_SQUARE_PERIOD, math.ceil(math.sqrt(max_other_rows) / block_size)
        )
        return {
            "grid_id": max(
                _LEAST_GRID_PERIOD, math.ceil(max_origin_rows / block_size**2)
            ),
            "px": spatial_period,
            "py": spatial_period,
        }

    def _tiled(self, pixels: DataFrame) -> DataFrame:
        tile_indices = {
            name: F.expr(f"{name} div {size}")
            for name, size in self._tile_sizes.items()
        }
        for name, period in json.loads(
            paths.read_text(self._spark, self._tiling)
        ).items():
            tile_indices[name] = F.pmod(tile_indices[name], period)
        return pixels.withColumn("tile", F.concat_ws("_", *tile_indices.values()))


class CurrentTsmJob(_DeliveryJob):
    """Maintains the ``pixels`` table with the latest total suspended matter (TSM) delivery per pixel and month."""

    def apply(self, deliveries: DataFrame) -> None:
        """Upsert one micro-batch. No-data rows are kept as tombstones so that stale values cannot reappear."""
        self._upsert("pixels", deliveries, PIXEL_MONTH_KEYS)

    def pixels(self) -> DataFrame:
        """Return the latest record for each pixel and month."""
        return self._read("pixels", SCHEMAS["tsm_pixels"])

    def monthly_summary(self) -> DataFrame:
        """Return the total and valid pixel counts, mean TSM and latest delivery time per grid and month."""
        masked_tsm = rasters.mask_no_data(TSM)
        return (
            self.pixels()
            .groupBy("grid_id", "month_start")
            .agg(
                F.count("*").alias("n_pixels"),
                F.count(masked_tsm).alias("n_valid"),
                F.avg(masked_tsm).alias("mean_tsm"),
                F.max("delivered_at").alias("last_delivered_at"),
            )
        )


class SurfaceNutrientsJob(_DeliveryJob):
    """Maintains the ``surface`` table with the band means of every pixel whose surface bands have all arrived.

    The ``bands`` table stores the latest row for each band, to handle incomplete pixels and revisions.
    """

    _SCHEMA = "grid_id long, month_start date, px int, py int, no3 double, po4 double, o2 double, complete_at timestamp"

    def apply(self, deliveries: DataFrame) -> None:
        """Upsert one micro-batch of bands and recompute surface values for the affected tiles."""
        surface_deliveries = deliveries.filter(F.col("band").isin(*SURFACE_BANDS))
        bands = self._revise("bands", surface_deliveries, [*PIXEL_MONTH_KEYS, "band"])
        complete_pixels = rasters.compute_band_means(bands, NUTRIENTS).filter(
            F.col("n_arrived") == len(SURFACE_BANDS)
        )
        surface = complete_pixels.select(
            *PIXEL_MONTH_KEYS, *NUTRIENTS, F.col("delivered_at").alias("complete_at")
        )
        self._replace("surface", self._tiled(surface))

    def surface(self) -> DataFrame:
        """Return the pixels that have all surface bands. A nutrient is null unless all its bands are valid."""
        return self._read("surface", self._SCHEMA)


class TurbidityAlertsJob(_DeliveryJob):
    """Maintains the ``zone_months`` table, where ``alert`` flags each zone and month with mean TSM above a threshold.

    The ``zone_tiles`` table stores partial aggregates per zone and tile, so a revision only reads pixels in affected tiles.
    """

    _SCHEMA = "zone_id long, month_start date, iso3 string, mean_tsm double, n_pixels long, peak_tsm double, alert boolean"
    _SUMS = "zone_id long, iso3 string, total double, n_pixels long, peak_tsm double, month_start date, tile string"

    def __init__(
        self,
        zones: DataFrame,
        grids: DataFrame,
        folder: str,
        threshold: float = TURBIDITY_THRESHOLD,
        **tiling_options: int,
    ) -> None:
        super().__init__(zones.sparkSession, folder, **tiling_options)
        self._index = ZoneIndex(
            assign_pixels_to_zones(zones.select("zone_id", "iso3", "geometry"), grids)
        )
        self._threshold = threshold

    def apply(self, deliveries: DataFrame) -> None:
        """Upsert the micro-batch's pixels that fall within zones and recompute alerts from the partial aggregates.

        Pixels revised to no-data still produce a zone row, so a month is rewritten even when its last alert clears.
        """
        pixels = self._revise(
            "pixels", self._index.narrow(deliveries), PIXEL_MONTH_KEYS
        )
        masked_tsm = rasters.mask_no_data(TSM)
        grouped_pixels = self._index.attach(pixels).groupBy(
            "zone_id", "iso3", *_PARTITION_COLUMNS
        )
        agg_exprs = (
            F.sum(masked_tsm).alias("total"),
            F.count(masked_tsm).alias("n_pixels"),
            F.max(masked_tsm).alias("peak_tsm"),
        )
        self._replace("zone_tiles", grouped_pixels.agg(*agg_exprs))
        zone_tiles = self._read("zone_tiles", self._SUMS).filter(
            build_partition_filter(deliveries, ["month_start"])
        )
        mean_tsm = F.try_divide(F.sum("total"), F.sum("n_pixels"))
        zone_months = zone_tiles.groupBy("zone_id", "month_start", "iso3").agg(
            mean_tsm.alias("mean_tsm"),
            F.sum("n_pixels").alias("n_pixels"),
            F.max("peak_tsm").alias("peak_tsm"),
            (mean_tsm > self._threshold).eqNullSafe(True).alias("alert"),
        )
        self._replace("zone_months", zone_months, ["month_start"])

    def alerts(self) -> DataFrame:
        """Return the currently active alerts."""
        return self._read("zone_months", self._SCHEMA).filter("alert").drop("alert")
