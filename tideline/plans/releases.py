"""Publish versioned releases of the suspended-matter collection, and report their contents and changes."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.plans.ingest import FULL_MONTH_SCOPE, seed_from_readings
from tideline.plans.products import TSM
from tideline.runtime import collect_bounded, estimate_num_partitions
from tideline.sinks.collection import PARTITION_COLUMNS, RasterCollection, Snapshot
from tideline.sinks.releases import is_in_partitions, partition_name
from tideline.sinks.tables import MAX_PARTITIONS

_COUNT_COLUMNS = (
    "n_pixels",
    "n_assets",
    "n_blocks",
    "n_added",
    "n_revised",
    "n_withdrawn",
)


def publish_tsm(
    deliveries: DataFrame,
    grids: DataFrame,
    collection: RasterCollection,
    cutoff: datetime | None = None,
) -> Snapshot:
    """Publish valid readings delivered before ``cutoff`` (all by default), with overviews and asset records.

    Only months whose delivery checksum differs from the previous release are recomputed and written.
    This detects late-arriving rows regardless of their date and makes publishing idempotent.
    Pixels whose grid is missing from ``grids`` are published without coordinates.
    """
    eligible_deliveries = (
        deliveries
        if cutoff is None
        else deliveries.filter(F.col("delivered_at") < cutoff)
    )
    label = None if cutoff is None else f"before {cutoff.astimezone(UTC).isoformat()}"
    latest_release = collection.at().release
    if label in latest_release.labels:
        return collection.at(label)
    partitioned = eligible_deliveries.withColumns(
        {"variable": F.lit(TSM), "delivery": F.lit(FULL_MONTH_SCOPE)}
    )
    checksum = F.sum(
        F.xxhash64(*eligible_deliveries.columns).cast("decimal(20,0)")
    ).cast("string")
    partition_checksums = partitioned.groupBy(*PARTITION_COLUMNS).agg(
        checksum.alias("stamp")
    )
    named_checksums = partition_checksums.select(
        partition_name(PARTITION_COLUMNS), "stamp", "month_start"
    )
    months = collect_bounded(named_checksums, MAX_PARTITIONS, "months")
    changed_partitions = latest_release.outdated(
        {name: month_checksum for name, month_checksum, _ in months}
    )
    if (
        label is None
        and not changed_partitions
        and latest_release.number not in latest_release.labels.values()
    ):
        return collection.at()
    pending_deliveries = eligible_deliveries.filter(
        F.col("month_start").isin(
            [month for name, _, month in months if name in changed_partitions]
        )
    )
    referenced_grids = (
        pending_deliveries.select("grid_id").distinct().join(grids, "grid_id", "left")
    )
    return seed_from_readings(
        pending_deliveries,
        referenced_grids,
        collection,
        overviews=True,
        replaced=changed_partitions,
        label=label,
    )


def describe_snapshot(snapshot: Snapshot) -> DataFrame:
    """Return the asset name, valid pixel count, mean value and overview block count of each raster in a release."""
    raster_keys = [*PARTITION_COLUMNS, "file_path"]
    pixel_stats = (
        snapshot.pixels()
        .groupBy(*raster_keys)
        .agg(F.count("value").alias("n_valid"), F.avg("value").alias("mean"))
    )
    block_counts = (
        snapshot.overviews()
        .groupBy(*raster_keys)
        .agg(F.count("mean").alias("n_blocks"))
    )
    summary = (
        snapshot.assets()
        .join(pixel_stats, raster_keys, "left")
        .join(block_counts, raster_keys, "left")
    )
    return summary.select(
        "variable", "month_start", "file_path", "asset", "n_valid", "mean", "n_blocks"
    )


def release_history(
    collection: RasterCollection, variable: str = TSM, first: int = 1
) -> DataFrame:
    """Count pixels, assets, blocks, and added, revised and withdrawn pixels per release and month.

    Starts at release ``first``. A month is included if it has readings in that release or the previous one.
    Pixels are compared only in partitions that the manifests show were replaced.
    """
    snapshots = [
        collection.at(number)
        for number in range(first - 1, collection.at().release.number + 1)
    ]
    release_sums = [
        _monthly_sums(previous, current, variable)
        for previous, current in pairwise(snapshots)
    ]
    partial_sums = _union_by_name(
        release_sums or [_monthly_sums(snapshots[0], snapshots[0], variable).limit(0)]
    )
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in (*_COUNT_COLUMNS, "pixel_sum", "block_sum")
    ]
    return (
        partial_sums.groupBy("release_no", "month_start")
        .agg(*sum_exprs)
        .filter(F.col("n_pixels") + F.col("n_withdrawn") > 0)
        .select(
            "release_no",
            "month_start",
            *_COUNT_COLUMNS[:3],
            F.try_divide("pixel_sum", "n_pixels").alias(f"mean_{variable}"),
            F.try_divide("block_sum", "n_blocks").alias("block_mean"),
            *_COUNT_COLUMNS[3:],
        )
    )


def _monthly_sums(previous: Snapshot, current: Snapshot, variable: str) -> DataFrame:
    """Compute partial aggregates of a release's metrics, returning multiple rows per month."""
    old_partitions = previous.release.partitions
    new_partitions = current.release.partitions
    is_added = is_in_partitions(
        PARTITION_COLUMNS, new_partitions.keys() - old_partitions.keys()
    )
    is_replaced = is_in_partitions(
        PARTITION_COLUMNS,
        [
            name
            for name in old_partitions
            if old_partitions[name] != new_partitions.get(name)
        ],
    )

    def aggregate_by_partition(df: DataFrame, **aggregations: Column) -> DataFrame:
        grouped = df.filter(F.col("variable") == variable).groupBy(*PARTITION_COLUMNS)
        return grouped.agg(*[expr.alias(name) for name, expr in aggregations.items()])

    def select_replaced_pixels(snapshot: Snapshot, value_alias: str) -> DataFrame:
        return (
            snapshot.pixels()
            .filter(is_replaced)
            .select(*pixel_keys, F.col("value").alias(value_alias))
        )

    pixel_keys = [*PARTITION_COLUMNS, "file_path", "px", "py"]
    old_value = F.col("was")
    new_value = F.col("now")
    pixel_totals = aggregate_by_partition(
        current.pixels(), n_pixels=F.count("value"), pixel_sum=F.sum("value")
    )
    old_pixels = select_replaced_pixels(previous, "was")
    new_pixels = select_replaced_pixels(current, "now")
    n_partitions = estimate_num_partitions(
        new_pixels.sparkSession, old_pixels.union(new_pixels).count()
    )
    partial_sums = [
        pixel_totals.withColumn("n_added", F.when(is_added, F.col("n_pixels"))),
        aggregate_by_partition(current.assets(), n_assets=F.count("*")),
        aggregate_by_partition(
            current.overviews(), n_blocks=F.count("mean"), block_sum=F.sum("mean")
        ),
        aggregate_by_partition(
            old_pixels.repartition(n_partitions, *pixel_keys).join(
                new_pixels.repartition(n_partitions, *pixel_keys), pixel_keys, "full"
            ),
            n_added=F.count_if(old_value.isNull() & new_value.isNotNull()),
            n_revised=F.count_if(old_value != new_value),
            n_withdrawn=F.count_if(old_value.isNotNull() & new_value.isNull()),
        ),
    ]
    return _union_by_name(partial_sums).withColumn(
        "release_no", F.lit(current.release.number)
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
