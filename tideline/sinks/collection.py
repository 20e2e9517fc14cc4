"""A collection of monthly rasters, stored as three Parquet tables that are versioned together."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.rasters import build_mean_pyramid
from tideline.runtime import checkpoint, repartition_by_key_range
from tideline.sinks.releases import Release, VersionedTables
from tideline.sinks.tables import (
    rebalance_for_write,
    repartition_by_row_count,
    unsorted_writes,
)
from tideline.sources import netcdf

PARTITION_COLUMNS = ["variable", "month_start", "delivery"]

_RASTER_SCHEMA = "variable string, month_start date, delivery string, file_path string"
_SCHEMAS = {
    "pixels": f"{_RASTER_SCHEMA}, px int, py int, lon double, lat double, value double",
    "overviews": f"{_RASTER_SCHEMA}, level int, block_x int, block_y int, n_valid long, mean double",
    "assets": (
        f"{_RASTER_SCHEMA}, collection string, asset string, crs string, width int, height int, "
        "x0 double, y0 double, dx double, dy double, "
        "bands array<struct<id:string,tileset_band_index:int,tileset_id:string,pyramiding_policy:string>>"
    ),
}


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of the three tables as of one release, isolated from concurrent writes."""

    tables: VersionedTables
    release: Release

    def pixels(self) -> DataFrame:
        """Return one row per raster and pixel, with its centre coordinates and ``value``."""
        return self.tables.read("pixels", self.release)

    def overviews(self) -> DataFrame:
        """Return one row per raster, level and block, with ``n_valid`` and ``mean``."""
        return self.tables.read("overviews", self.release)

    def assets(self) -> DataFrame:
        """Return one row per raster, with its asset name, grid and band descriptor."""
        return self.tables.read("assets", self.release)


class RasterCollection:
    """Pixels, mean overviews and asset records, partitioned by variable, month and delivery.

    Each write is an atomic release (:mod:`tideline.sinks.releases`): after a failure, readers see all or none of it.
    Rewriting a variable and month with the same ``delivery`` overwrites that partition, so reruns are
    idempotent. Writing with a different ``delivery`` appends tiles to the existing ones. No-data pixels
    are stored as null so that a fully cloud-covered month still overwrites its previous version.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._tables = VersionedTables(spark, folder, _SCHEMAS, PARTITION_COLUMNS)

    def at(self, release: int | str | None = None) -> Snapshot:
        """Return the snapshot for a release number or label, defaulting to the latest release."""
        return Snapshot(self._tables, self._tables.release(release))

    def restore(self, release: int | str) -> Snapshot:
        """Atomically roll back all three tables to a release. The rolled-back releases remain readable."""
        return Snapshot(self._tables, self._tables.restore(release))

    def place(self, strips: DataFrame) -> DataFrame:
        """Checkpoint strips so that they are decoded only once for counting, writing and reporting."""
        return checkpoint(strips)

    def place_pixels(self, pixels: DataFrame, n_rows: int) -> DataFrame:
        """Range-partition about ``n_rows`` pixel rows to bound task size, then checkpoint them like :meth:`place`."""
        return checkpoint(
            repartition_by_key_range(
                pixels, [*PARTITION_COLUMNS, "file_path", "py"], n_rows
            )
        )

    def write(
        self, strips: DataFrame, assets: DataFrame, overviews: bool = False
    ) -> Snapshot:
        """Publish single-band strips from :meth:`place` as pixels, with asset records and optional overviews.

        If the collection already has overviews, they are always updated. Strips are exploded in the write tasks
        to avoid shuffling pixel rows. Pixels use far more memory than strips, so tasks are sized by pixel
        count and write directly to their files without another sort.
        """
        strip_keys = ["file_path", "first_row"]
        repartitioned = repartition_by_row_count(
            strips, PARTITION_COLUMNS, strip_keys, weight=F.size("values")
        )
        sorted_strips = repartitioned.sortWithinPartitions(
            *PARTITION_COLUMNS, *strip_keys
        )
        tables = {"assets": rebalance_for_write(assets, PARTITION_COLUMNS)}
        if overviews or self.at().release.has("overviews"):
            # Pixels and overviews are written by separate jobs, so checkpoint to avoid repeating the shuffle.
            sorted_strips = checkpoint(sorted_strips)
            tables["overviews"] = netcdf.overviews(sorted_strips)
        tables["pixels"] = netcdf.pixels(sorted_strips)
        with unsorted_writes(strips.sparkSession):
            return Snapshot(
                self._tables,
                self._tables.publish(tables, self._tables.partitions_of(assets)),
            )

    def write_pixels(
        self,
        pixels: DataFrame,
        assets: DataFrame,
        overviews: bool = False,
        replaced: Mapping[str, str | None] | None = None,
        label: str | None = None,
    ) -> Snapshot:
        """Publish pixel rows from :meth:`place_pixels` that have no source file. Otherwise like :meth:`write`.

        See :meth:`VersionedTables.publish` for ``label`` and ``replaced``, which defaults to the assets' partitions.
        """
        tables = {
            "pixels": pixels,
            "assets": rebalance_for_write(assets, PARTITION_COLUMNS),
        }
        if overviews or self.at().release.has("overviews"):
            tables["overviews"] = build_mean_pyramid(
                pixels,
                [*PARTITION_COLUMNS, "file_path"],
                "value",
                netcdf.ALIGNED_LEVELS,
            )
        partitions = (
            self._tables.partitions_of(assets) if replaced is None else replaced
        )
        with unsorted_writes(pixels.sparkSession):
            return Snapshot(
                self._tables, self._tables.publish(tables, partitions, label)
            )

    def pixels(self) -> DataFrame:
        """Return the latest pixels. Use :meth:`at` for consistent reads across several tables."""
        return self.at().pixels()

    def overviews(self) -> DataFrame:
        """Return the latest overviews."""
        return self.at().overviews()

    def assets(self) -> DataFrame:
        """Return the latest asset records."""
        return self.at().assets()
