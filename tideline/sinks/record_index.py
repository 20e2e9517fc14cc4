"""A persistent spatial index over a folder of Shapefiles, so that a query opens only the sets with matches.

The index stores every record's bounding box in spatially clustered Parquet, so a query skips most of the index too.
Each refresh publishes the new or changed sets as one *batch* in a release (:mod:`tideline.sinks.releases`).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import boxes
from tideline.runtime import broadcast_if_small, checkpoint
from tideline.sinks.releases import VersionedTables
from tideline.sinks.tables import rebalance_for_write
from tideline.sources import vector

_TILE_DEGREES = 4
_RANGE_SCHEMA = (
    "batch string, file_path string, problem string, first_record int, n_bytes long"
)
_SCHEMAS = {
    "sets": "batch string, file_path string, stamp long",
    "ranges": f"{_RANGE_SCHEMA}, n_records int, members struct<shp:string,shx:string,dbf:string,cpg:string>",
    "records": f"{_RANGE_SCHEMA}, record_no int, tile long, box struct<xmin:double,ymin:double,xmax:double,ymax:double>",
}


@dataclass(frozen=True)
class IndexedSets:
    """The index entries for the Shapefile sets in one listing.

    ``sets`` flags which were ``reindexed`` by this refresh. ``ranges`` and ``records`` are the output of
    :func:`vector.plan_shapefile_ranges` and :func:`vector.read_record_boxes`. A record's ``tile`` is null if its
    bounding box is invalid, meaning inverted or outside the longitude and latitude range.
    """

    sets: DataFrame
    ranges: DataFrame
    records: DataFrame

    def problems(self) -> DataFrame:
        """Return the ``file_path`` and ``problem`` of each indexing failure."""
        return self.records.filter(F.col("problem").isNotNull()).select(
            "file_path", "problem"
        )

    def within(self, west: float, south: float, east: float, north: float) -> DataFrame:
        """Return records that may intersect the bounds. The predicate is pushed down to skip row groups and pages."""
        box = F.col("box")
        intersects = (
            (box.xmin <= east)
            & (box.xmax >= west)
            & (box.ymin <= north)
            & (box.ymax >= south)
        )
        return self.records.filter(
            F.col("problem").isNull() & (intersects | F.col("tile").isNull())
        )

    def catalog(self) -> DataFrame:
        """Summarize each set: any ``problem``, its shape count (including deleted) and the extent of valid boxes."""
        summary_df = self.records.groupBy("file_path").agg(
            F.min("problem").alias("problem"),
            F.count("record_no").alias("n_shapes"),
            boxes.envelope_agg(F.when(F.col("tile").isNotNull(), F.col("box"))).alias(
                "box"
            ),
        )
        joined_df = self.sets.join(summary_df, "file_path", "left").fillna(
            {"n_shapes": 0}
        )
        return joined_df.select(
            "file_path", "reindexed", "problem", "n_shapes", "box.*"
        )


class RecordIndex:
    """A spatial index in a dedicated folder. Stale entries for changed or removed sets are retained but ignored."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._tables = VersionedTables(spark, folder, _SCHEMAS, ["batch"])

    def refresh(
        self, listing_df: DataFrame, range_bytes: int = vector.RANGE_BYTES
    ) -> IndexedSets:
        """Index the listed sets in which a file has a new location, size or modification time. No others are opened."""
        join_keys, batch_id, release = (
            ["file_path", "stamp"],
            uuid.uuid4().hex,
            self._tables.release(),
        )
        fingerprints_df = checkpoint(_fingerprint_sets(listing_df))
        pending_df = checkpoint(
            fingerprints_df.join(
                self._tables.read("sets", release), join_keys, "left_anti"
            )
        )
        if not pending_df.isEmpty():
            ranges_df = vector.plan_shapefile_ranges(
                pending_df.select(F.inline("files")), range_bytes
            )
            records_df = rebalance_for_write(
                vector.read_record_boxes(ranges_df, range_bytes).withColumn(
                    "tile", _tile_id()
                ),
                ["tile"],
            )
            new_entries = {
                "sets": pending_df,
                "ranges": ranges_df,
                "records": records_df,
            }
            tables = {
                name: df.withColumn("batch", F.lit(batch_id))
                for name, df in new_entries.items()
            }
            tables["records"] = tables["records"].sortWithinPartitions(
                "batch", "tile", "box.xmin"
            )
            release = self._tables.publish(tables, {batch_id: None})

        # Concurrent refreshes may index the same set twice. Either entry is valid, so deduplicate to one.
        entries_df = self._tables.read("sets", release).join(
            fingerprints_df, join_keys, "left_semi"
        )
        sets_df = checkpoint(
            entries_df.groupBy("file_path").agg(F.min("batch").alias("batch"))
        )
        lookup_df = broadcast_if_small(sets_df)
        indexed_dfs = [
            self._tables.read(name, release).join(lookup_df, sets_df.columns)
            for name in ("ranges", "records")
        ]
        return IndexedSets(
            sets_df.withColumn("reindexed", F.col("batch") == batch_id),
            *[df.drop("batch") for df in indexed_dfs],
        )


def _fingerprint_sets(listing_df: DataFrame) -> DataFrame:
    """Return each set with its ``files`` and a fingerprint, ``stamp``, that changes when any of them does."""
    file_metadata = F.struct("file_path", "location", "n_bytes", "modified_at")
    members_df = listing_df.filter(vector.is_shapefile_member()).select(
        vector.shapefile_path().alias("file_path"), file_metadata
    )
    sets_df = (
        members_df.toDF("file_path", "file")
        .groupBy("file_path")
        .agg(F.collect_list("file").alias("files"))
    )
    has_shp_file = F.array_contains("files.file_path", F.col("file_path"))
    return sets_df.filter(has_shp_file).withColumn(
        "stamp", F.xxhash64(F.sort_array("files"))
    )


def _tile_id() -> Column:
    box = F.col("box")
    in_valid_range = (
        (F.abs(box.xmin) <= 360)
        & (F.abs(box.ymin) <= 90)
        & (box.xmax <= 360)
        & (box.ymax <= 90)
    )
    tile_id = F.floor(box.xmin / _TILE_DEGREES) * 360 + F.floor(
        box.ymin / _TILE_DEGREES
    )
    return F.when(
        in_valid_range & (box.xmin <= box.xmax) & (box.ymin <= box.ymax), tile_id
    )
