"""Load archive files into raster collections. All jobs are idempotent: reruns never duplicate pixels.

A collection uses one of three ingestion modes: full-month loads, resumable batches, or file streaming.
The modes do not track each other's deliveries, so each needs its own folder.

An ``archive`` is a file table or a listing, for example of a folder or of landed downloads.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import rasters
from tideline.paths import is_complete
from tideline.plans import products
from tideline.plans.archive import parse_tsm_manifests
from tideline.plans.products import FORECAST, HINDCAST, STATUS_LOADED, TSM
from tideline.runtime import broadcast_if_small, checkpoint
from tideline.sinks.collection import RasterCollection, Snapshot
from tideline.sinks.tables import load, save, materialize_to_scratch, upsert
from tideline.sources import netcdf
from tideline.sources.files import is_listing

FULL_MONTH_SCOPE = "month"
"""Delivery key shared by the jobs that load full months of TSM, which therefore overwrite each other's output."""


def load_files(
    files: DataFrame,
    collection: RasterCollection,
    delivery: Column,
    report_path: str,
    overviews: bool = False,
) -> DataFrame:
    """Decode product files once, store their pixels and asset records, and report on every file and variable.

    Returns the report, whose ``status`` gives the reason a raster was skipped. It is saved last, so a
    complete report guarantees that the load finished.
    """
    strips = collection.place(
        products.read_rasters(files).withColumn("delivery", delivery)
    )
    loaded = products.filter_loaded_strips(strips)
    assets = loaded.filter(netcdf.is_first_strip()).withColumns(
        {"crs": F.lit(products.CRS), **products.asset_columns()}
    )
    collection.write(loaded, assets, overviews)
    return save(products.summarize_load_status(strips), report_path)


def ingest_archive(archive: DataFrame, collection: RasterCollection) -> DataFrame:
    """Load all TSM, hindcast and forecast files listed in the archive, and save a report as ``archive_files``."""
    is_nutrient = products.is_nutrient_file()
    files = products.select_product_files(archive).filter(
        ~is_nutrient | F.col("source").isin(HINDCAST, FORECAST)
    )
    delivery = F.when(is_nutrient, F.col("source")).otherwise(FULL_MONTH_SCOPE)
    return load_files(files, collection, delivery, f"{collection.folder}/archive_files")


def ingest_tsm(
    manifest_files: DataFrame, archive: DataFrame, collection: RasterCollection
) -> DataFrame:
    """Load the TSM files listed in the manifests, with overviews, and report the status of every entry."""
    manifest_entries = checkpoint(parse_tsm_manifests(manifest_files))
    content_columns = ["location", "n_bytes"] if is_listing(archive) else ["content"]
    files = archive.join(broadcast_if_small(manifest_entries), "file_path").select(
        "file_path", "month_start", *content_columns
    )
    report = load_files(
        files,
        collection,
        F.lit(FULL_MONTH_SCOPE),
        f"{collection.folder}/tsm_files",
        overviews=True,
    )
    fallback_status = F.when(F.col("month_start").isNull(), "bad_name").otherwise(
        "missing"
    )
    manifest_report = manifest_entries.join(
        report.drop("month_start"), "file_path", "left"
    ).select(
        "file_name",
        "month_start",
        F.coalesce("status", fallback_status).alias("status"),
        "asset",
        "n_pixels",
        "n_valid",
        F.col("mean_value").alias("mean_tsm"),
        "mean_lon",
        "mean_lat",
    )
    return save(manifest_report, f"{collection.folder}/tsm_report")


def ingest_nutrients(
    archive: DataFrame,
    collection: RasterCollection,
    sources: Collection[str] | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Load the surface means of all nutrients, with overviews, and report the status of every file and variable.

    ``sources`` and ``years`` restrict the load to those archive folders. Each source is a separate
    delivery, so loading one never affects another.
    """
    files = products.select_product_files(archive.filter(products.is_nutrient_file()))
    if sources is not None:
        files = files.filter(F.col("source").isin(list(sources)))
    if years is not None:
        files = files.filter(
            F.split_part("file_path", F.lit("/"), F.lit(4)).isin(
                [str(year) for year in years]
            )
        )
    report = load_files(
        files,
        collection,
        F.col("source"),
        f"{collection.folder}/nutrient_files",
        overviews=True,
    )
    return report.drop("format", "mean_lon", "mean_lat")


class BatchLoader:
    """Loads the TSM archive incrementally, with each run taking only unprocessed files.

    A run saves the list of files it claims, loads them as a separate delivery, and then marks them
    as processed. An interrupted run is retried with the same list.
    """

    def __init__(self, spark: SparkSession, collection: RasterCollection) -> None:
        self._spark = spark
        self._collection = collection

    def run(self, archive: DataFrame, max_files: int | None = None) -> int:
        """Process the next ``max_files`` files in path order, or all pending files, and return the file count."""
        run_no = 1
        while is_complete(self._spark, self._path("handled", run_no)):
            run_no += 1
        files = products.select_product_files(archive.filter(products.is_tsm_file()))
        if is_complete(self._spark, self._path("claims", run_no)):
            claimed_paths = load(
                self._spark, self._path("claims", run_no), "file_path string"
            )
        else:
            pending = files.select("file_path").join(
                self._handled(), "file_path", "left_anti"
            )
            if pending.isEmpty():
                return 0
            if max_files is not None:
                pending = pending.orderBy("file_path").limit(max_files)
            claimed_paths = save(pending, self._path("claims", run_no))
        claimed_files = files.join(
            broadcast_if_small(claimed_paths), "file_path", "left_semi"
        )
        return load_files(
            claimed_files,
            self._collection,
            F.lit(f"run-{run_no}"),
            self._path("handled", run_no),
        ).count()

    def report(self) -> DataFrame:
        """Return each processed file's run number, load status, and the count and sum of its valid stored pixels."""
        pixels = self._collection.pixels().filter(F.col("variable") == TSM)
        pixel_stats = pixels.groupBy("file_path").agg(
            F.count("value").alias("n_valid"), F.sum("value").alias("sum_tsm")
        )
        processed = self._handled().select(
            "file_path", "run_no", (F.col("status") == STATUS_LOADED).alias("loaded")
        )
        return processed.join(pixel_stats, "file_path", "left").fillna(0)

    def _handled(self) -> DataFrame:
        return load(
            self._spark,
            f"{self._collection.folder}/handled",
            "file_path string, status string, run_no int",
        )

    def _path(self, table: str, run_no: int) -> str:
        return f"{self._collection.folder}/{table}/run_no={run_no}"


def seed_from_readings(
    deliveries: DataFrame, grids: DataFrame, collection: RasterCollection, **options
) -> Snapshot:
    """Publish the valid readings from a TSM pixel table to the collection, with one asset per grid and month.

    Pixels with an unknown grid cannot be georeferenced and are dropped. ``options`` are passed to :meth:`RasterCollection.write_pixels`.
    """
    # Broadcast to avoid skew: shuffling by grid would send all pixels of a global grid to one task.
    grids = broadcast_if_small(checkpoint(grids))
    georeferenced = rasters.georeference(
        rasters.get_latest_valid_readings(deliveries, TSM), grids, "inner"
    )
    source_path = F.concat(F.lit("grid:"), F.col("grid_id").cast("string"))
    common_columns = {
        "variable": F.lit(TSM),
        "delivery": F.lit(FULL_MONTH_SCOPE),
        "file_path": source_path,
    }
    pixels = collection.place_pixels(
        georeferenced.withColumnRenamed(TSM, "value").withColumns(common_columns),
        deliveries.count(),
    )
    asset = F.concat(
        F.lit("TSM_"), F.replace(F.col("month_start").cast("string"), F.lit("-"))
    )
    asset_columns = {
        "collection": F.lit(products.TSM_COLLECTION),
        "asset": asset,
        "bands": products.band_descriptors(asset),
    }
    assets = pixels.select("grid_id", "month_start").distinct().join(grids, "grid_id")
    asset_records = assets.withColumns(
        {
            **common_columns,
            **asset_columns,
            "crs": F.coalesce("crs", F.lit(products.CRS)),
        }
    )
    return collection.write_pixels(pixels, asset_records, **options)


def replace_tsm_months(archive: DataFrame, collection: RasterCollection) -> DataFrame:
    """Overwrite only the months with a usable file in the archive, and return a before/after comparison."""

    def aggregate_by_month(*aggregates: Column) -> DataFrame:
        pixels = collection.pixels().filter(
            (F.col("variable") == TSM) & F.col("value").isNotNull()
        )
        return pixels.groupBy("month_start").agg(*aggregates)

    counts_before = checkpoint(aggregate_by_month(F.count("*").alias("n_before")))
    files = products.select_product_files(archive.filter(products.is_tsm_file()))
    report = load_files(
        files, collection, F.lit(FULL_MONTH_SCOPE), f"{collection.folder}/tsm_files"
    )
    loaded_months = (
        report.filter(F.col("status") == STATUS_LOADED)
        .select("month_start", "status")
        .distinct()
    )
    action = (
        F.when(F.col("status").isNull(), "kept")
        .when(F.col("n_before").isNull(), "added")
        .otherwise("replaced")
    )
    return (
        counts_before.join(
            aggregate_by_month(
                F.count("*").alias("n_after"), F.avg("value").alias("mean_after")
            ),
            "month_start",
            "full",
        )
        .join(loaded_months, "month_start", "left")
        .select(
            "month_start", action.alias("action"), "n_before", "n_after", "mean_after"
        )
        .fillna({"n_before": 0, "n_after": 0})
    )


class NutrientSeries:
    """A persisted nutrient time series that accepts hindcast and forecast loads in any order."""

    _CELL = ["variable", "month_start", "lon", "lat"]
    _SCHEMA = (
        "variable string, month_start date, lon double, lat double, source string, "
        "modified_at timestamp, file_path string, value double"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def load(self, archive: DataFrame, source: str) -> None:
        """Upsert one source's values. Within a source, each cell takes its value from the latest file that has one."""
        files = products.select_product_files(
            archive.filter(F.col("file_path").startswith(f"/nutrients/{source}/"))
        )
        values = products.extract_surface_values(
            materialize_to_scratch(products.read_rasters(files))
        )
        order_columns = ["modified_at", "file_path"]
        updates = values.select(*self._CELL, "source", *order_columns, "value")
        upsert(
            updates,
            self._path,
            [*self._CELL, "source"],
            order_columns,
            ["source", "month_start"],
        )

    def merged(self) -> DataFrame:
        """Return each cell's hindcast value, falling back to the forecast, along with any ``superseded`` forecast value."""
        stored = load(self._spark, self._path, self._SCHEMA)
        hindcast = F.max(F.when(F.col("source") == HINDCAST, F.col("value")))
        forecast = F.max(F.when(F.col("source") == FORECAST, F.col("value")))
        return stored.groupBy(*self._CELL).agg(
            F.coalesce(hindcast, forecast).alias("value"),
            F.when(hindcast.isNotNull(), HINDCAST).otherwise(FORECAST).alias("source"),
            F.when(hindcast.isNotNull(), forecast).alias("superseded"),
        )
