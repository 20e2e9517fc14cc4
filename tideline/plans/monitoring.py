"""Monthly zone means, refreshed incrementally from the releases of a raster collection."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans.exposure import series_from_pixels
from tideline.sinks.collection import Snapshot
from tideline.sinks.releases import Release, VersionedTables, is_in_partitions
from tideline.sinks.tables import rebalance_for_write

_MONTH_KEYS = ["variable", "month_start"]
_SERIES_SCHEMA = "zone_id long, variable string, month_start date, n_values long, value double, release_no int"


class ZoneSeriesTable:
    """The materialized output of :func:`series_from_pixels`, with the source ``release_no`` of each month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._tables = VersionedTables(
            spark, folder, {"series": _SERIES_SCHEMA}, _MONTH_KEYS
        )

    def refresh(self, zones: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Sync the series to the snapshot's release and return it. Releases can be skipped or rolled back.

        Changed months are detected from the manifests, and only their pixels are read. A change to the zones
        invalidates all months. Each refresh is one atomic commit, so an interruption never exposes partial results.
        """
        release = self._tables.release()
        if stale_partitions := release.outdated(
            _compute_month_fingerprints(zones, snapshot.release)
        ):
            series = series_from_pixels(
                zones,
                snapshot.pixels().filter(
                    is_in_partitions(_MONTH_KEYS, stale_partitions)
                ),
            )
            versioned_series = series.withColumn(
                "release_no", F.lit(snapshot.release.number)
            )
            release = self._tables.publish(
                {"series": rebalance_for_write(versioned_series, _MONTH_KEYS)},
                stale_partitions,
            )
        return self._tables.read("series", release)


def _compute_month_fingerprints(zones: DataFrame, release: Release) -> dict[str, str]:
    """Return a hash per variable and month, computed from the zone checksum and the delivery and write IDs."""
    (checksum,) = zones.agg(
        F.sum(F.xxhash64("zone_id", "geometry").cast("decimal(20,0)"))
    ).first()
    hash_inputs = defaultdict(lambda: [str(checksum)])
    for partition, write_id in sorted(release.partitions.items()):
        variable, month, delivery = partition.split("/", 2)
        hash_inputs[f"{variable}/{month}"] += [delivery, write_id]
    return {
        month_key: hashlib.sha1("\n".join(parts).encode()).hexdigest()
        for month_key, parts in hash_inputs.items()
    }
