"""Ingest raster files as they arrive in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.plans import products
from tideline.plans.ingest import load_files
from tideline.runtime import spread
from tideline.sinks.collection import RasterCollection
from tideline.sinks.tables import load
from tideline.streaming.batches import start_foreach_batch_query


class RasterIngestJob:
    """Writes each micro-batch of files to a collection as a separate delivery, so every file is loaded exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.collection = RasterCollection(spark, folder)
        self._spark = spark
        self._folder = folder

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume a stream of ``file_path`` and ``content`` rows; see :func:`start_foreach_batch_query`."""
        return start_foreach_batch_query(
            products.select_product_files(files), self.apply, self._folder, interval
        )

    def apply(self, files: DataFrame, batch_id: int) -> None:
        """Load one micro-batch of product files."""
        report_path = f"{self._folder}/arrivals/batch_no={batch_id}"
        load_files(
            spread(files), self.collection, F.lit(f"batch-{batch_id}"), report_path
        )

    def quarantine(self) -> DataFrame:
        """Return the skipped files and variables, with the reason in ``status``."""
        schema = "file_path string, variable string, status string, format string, batch_no long"
        return load(self._spark, f"{self._folder}/arrivals", schema).filter(
            F.col("status") != products.STATUS_LOADED
        )

    def monthly_summary(self) -> DataFrame:
        """Return the loaded file count, valid pixel count and mean pixel value per variable and month."""
        group_keys = ["variable", "month_start"]
        pixels_by_file = self.collection.pixels().groupBy(*group_keys, "file_path")
        return (
            pixels_by_file.agg(
                F.count("value").alias("valid"), F.sum("value").alias("total")
            )
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("n_files"),
                F.sum("valid").alias("n_valid"),
                F.try_divide(F.sum("total"), F.sum("valid")).alias("mean_value"),
            )
        )
