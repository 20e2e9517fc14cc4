"""Versioned, partitioned Parquet tables with atomic multi-table commits.

Spark writes new data to separate folders that are not yet visible to readers. A small JSON manifest then maps
each partition to a write ID. Creating that manifest under the next release number is the single commit point.
Nothing is overwritten or deleted, so concurrent readers are unaffected and old releases stay readable.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline import paths
from tideline.runtime import collect_bounded, run_concurrently
from tideline.sinks.tables import MAX_PARTITIONS, empty_dataframe


@dataclass(frozen=True)
class Release:
    """A release manifest. Number 0 is the empty state before the first release."""

    number: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    """Maps each partition to the ID of the write that holds it, across all tables."""

    tables: dict[str, list[str]] = field(default_factory=dict)
    """Maps each of those write IDs to the tables it includes."""

    labels: dict[str, int] = field(default_factory=dict)
    """Maps each label assigned so far to its release number."""

    stamps: dict[str, str] = field(default_factory=dict)
    """Input fingerprints recorded by writers, used to detect whether a partition needs rewriting."""

    def has(self, table: str) -> bool:
        """Return whether any current write includes the table."""
        return any(table in table_names for table_names in self.tables.values())

    def outdated(self, fingerprints: Mapping[str, str]) -> dict[str, str | None]:
        """Return partitions with a new, changed or missing input fingerprint, for :meth:`VersionedTables.publish`."""
        return {
            name: fingerprints.get(name)
            for name in {*fingerprints, *self.stamps}
            if fingerprints.get(name) != self.stamps.get(name)
        }


def partition_name(partition_by: Sequence[str]) -> Column:
    """Return a row's partition name as it appears in a manifest."""
    return F.concat_ws("/", *partition_by)


def is_in_partitions(
    partition_by: Sequence[str], partition_names: Iterable[str]
) -> Column:
    """Return whether a row is in one of the named partitions. A scan evaluates this once per partition folder."""
    names_array = F.from_json(
        F.lit(json.dumps(sorted(partition_names))), "array<string>"
    )
    return F.array_contains(names_array, partition_name(partition_by))


class VersionedTables:
    """Versioned tables with fixed schemas under one folder, all partitioned by the same columns."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, str],
        partition_by: Sequence[str],
    ) -> None:
        self._spark, self._folder = spark, folder
        self._schemas = schemas
        self._partition_by = partition_by

    def release(self, version: int | str | None = None) -> Release:
        """Return the release with the given number or label, or the latest by default."""
        if isinstance(version, int):
            if version and self._lacks(version):
                raise LookupError(f"{self._folder} has no release {version}")
            return (
                Release(
                    **json.loads(paths.read_text(self._spark, self._manifest(version)))
                )
                if version
                else Release()
            )
        latest = self.release(self._count())
        if version is not None and version not in latest.labels:
            raise LookupError(f"{self._folder} has no release {version!r}")
        return latest if version is None else self.release(latest.labels[version])

    def read(self, table: str, release: Release) -> DataFrame:
        """Read a table as of a release. Partition pruning works as usual."""
        schema = StructType.fromDDL(self._schemas[table])
        base_path = f"{self._folder}/data/{table}"
        folders = [
            f"{base_path}/write_id={write_id}"
            for write_id, tables in release.tables.items()
            if table in tables
        ]
        if not folders:
            return empty_dataframe(self._spark, schema)
        active_partitions = [
            f"{write_id}/{partition}"
            for partition, write_id in release.partitions.items()
        ]
        reader = self._spark.read.schema(
            f"{self._schemas[table]}, write_id string"
        ).option("basePath", base_path)
        df = reader.parquet(*folders).filter(
            is_in_partitions(["write_id", *self._partition_by], active_partitions)
        )
        return df.select(*schema.names)

    def partitions_of(self, df: DataFrame) -> dict[str, None]:
        """Return the partitions present in a materialized table, in the form that :meth:`publish` expects."""
        partitions_df = df.select(partition_name(self._partition_by)).distinct()
        return {
            name: None
            for (name,) in collect_bounded(partitions_df, MAX_PARTITIONS, "partitions")
        }

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        replaced_partitions: Mapping[str, str | None],
        label: str | None = None,
    ) -> Release:
        """Atomically replace the given partitions in all tables, leaving the others unchanged.

        ``replaced_partitions`` maps partition names to an input fingerprint or None. Rows in other partitions are
        ignored, and a partition without rows becomes empty. If ``label`` exists, its release is returned instead.
        """
        write_id = uuid.uuid4().hex
        if label not in self.release().labels:
            run_concurrently(
                self._spark,
                *[
                    partial(self._write, name, df, write_id)
                    for name, df in tables.items()
                ],
            )
        while label not in (latest := self.release()).labels:
            partitions, tables_by_write = latest.partitions | dict.fromkeys(
                replaced_partitions, write_id
            ), latest.tables | {write_id: list(tables)}
            release = Release(
                number=latest.number + 1,
                partitions=partitions,
                tables={
                    active_id: tables_by_write[active_id]
                    for active_id in partitions.values()
                },
                labels=(
                    latest.labels
                    if label is None
                    else latest.labels | {label: latest.number + 1}
                ),
                stamps={
                    name: fingerprint
                    for name, fingerprint in {
                        **latest.stamps,
                        **replaced_partitions,
                    }.items()
                    if fingerprint is not None
                },
            )
            # Optimistic concurrency: if another writer committed this number first, retry on top of its release.
            if self._commit(release):
                return release
        return self.release(label)

    def restore(self, version: int | str) -> Release:
        """Republish an earlier release, unless the latest already has the same content. No data is copied."""
        target = self.release(version)
        while (latest := self.release()).partitions != target.partitions:
            if self._commit(
                release := replace(
                    target, number=latest.number + 1, labels=latest.labels
                )
            ):
                return release
        return latest

    def _commit(self, release: Release) -> bool:
        return paths.create_once(
            self._spark, self._manifest(release.number), json.dumps(asdict(release))
        )

    def _write(self, table: str, df: DataFrame, write_id: str) -> None:
        writer = df.select(
            *StructType.fromDDL(self._schemas[table]).names
        ).write.partitionBy(*self._partition_by)
        writer.parquet(f"{self._folder}/data/{table}/write_id={write_id}")

    def _count(self) -> int:
        """Find the latest release number by exponential search, which relies on the numbers having no gaps."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._lacks
        )

    def _lacks(self, number: int) -> bool:
        return not paths.exists(self._spark, self._manifest(number))

    def _manifest(self, number: int) -> str:
        return f"{self._folder}/releases/{number:08d}.json"
