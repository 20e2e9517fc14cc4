"""A landing zone in shared storage that holds downloaded files and a receipt (metadata record) for each.

A task streams the response body in chunks to a temporary file and then renames it, so a file at its final path
is complete. The rename is the commit: it does not involve the driver, and survives task or job failure.
Receipts are written afterwards in batches. A lost receipt is rebuilt from the stored file without re-downloading.
"""

from __future__ import annotations

import hashlib
import re
import urllib.parse
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tideline.operators.tables import keep_latest
from tideline.paths import qualify_path
from tideline.runtime import broadcast_if_small, checkpoint
from tideline.sinks.tables import load, materialize_to_scratch
from tideline.sources import web
from tideline.storage import resolve_filesystem, open_file

RECEIPT_FILES = 1000
RECEIPT_BYTES = 1 << 30

_MAX_SEGMENT_BYTES = 240
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RECEIPT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "landed_as": pa.string(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "modified_at": _TIMESTAMP_TYPE,
        "landed_at": _TIMESTAMP_TYPE,
    }
)
_FAILURE_SCHEMA = pa.schema(
    {"file_path": pa.string(), "status": pa.int32(), "error": pa.string()}
)


@dataclass(frozen=True)
class Server:
    """A download source. Each ``file_path`` is appended to ``base_url``, or used as a full URL if that is empty.

    Credentials in ``base_url`` are only used inside tasks and never appear in rows, query plans or messages.
    """

    base_url: str = ""
    connections: int = web.MAX_CONNECTIONS_PER_HOST
    attempts: int = 3
    timeout: float = 60.0

    def __repr__(self) -> str:
        return f"Server({urllib.parse.urlsplit(self.base_url).hostname})"

    def stream(self, file_path: str) -> Iterator[bytes]:
        """Stream a file's content in chunks."""
        url = (
            self.base_url.rstrip("/") + urllib.parse.quote(file_path)
            if self.base_url
            else file_path
        )
        return web.stream(url, self.timeout)


Archive = Server | DataFrame
"""A server, or a file table used in place of one. Null content in the table counts as a failed transfer."""


class LandingZone:
    """Manages the ``files`` and ``receipts`` subfolders of a folder. Concurrent fetches are not supported."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self.files_folder = f"{self._folder}/files"

    def listing(self) -> DataFrame:
        """Return a listing of the landed files for readers, keyed by archive ``file_path`` and including ``sha256``."""
        location = F.concat(F.lit(self.files_folder), "landed_as").alias("location")
        modified_at = F.coalesce("modified_at", "landed_at").alias("modified_at")
        return self._receipts().select(
            "file_path", modified_at, "n_bytes", location, "sha256"
        )

    def fetch(
        self,
        requested_df: DataFrame,
        archive: Archive,
        path_segments: Column | None = None,
    ) -> DataFrame:
        """Download each requested ``file_path`` that is missing or has a later ``modified_at`` than its landed copy.

        ``path_segments`` is an array of the destination folders and file name, and defaults to those of ``file_path``.
        Returns the failed transfers with their ``status`` and ``error``. Failures do not abort the job, and a later
        call retries them. All transfers run in one stage of one job, regardless of the number of files.
        """
        file_system, path = resolve_filesystem(self.files_folder)
        file_system.create_dir(path)
        pending_df = self._pending(
            requested_df,
            (
                F.split(F.ltrim("file_path", F.lit("/")), "/")
                if path_segments is None
                else path_segments
            ),
        )
        if isinstance(archive, Server):
            transfers_df = web.repartition_by_host(
                pending_df, "file_path", archive.connections
            )
            worker = _DownloadWorker(self._folder, archive)
        else:
            content_df = archive.select("file_path", "content")
            transfers_df = content_df.join(
                broadcast_if_small(checkpoint(pending_df)), "file_path"
            )
            worker = _DownloadWorker(self._folder)
        return materialize_to_scratch(
            transfers_df.mapInArrow(worker.deliver, from_arrow_schema(_FAILURE_SCHEMA))
        )

    def _receipts(self) -> DataFrame:
        receipts_df = load(
            self._spark, f"{self._folder}/receipts", from_arrow_schema(_RECEIPT_SCHEMA)
        )
        return keep_latest(receipts_df, ["file_path"], ["landed_at"])

    def _pending(self, requested_df: DataFrame, path_segments: Column) -> DataFrame:
        modified_at = (
            F.col("modified_at")
            if "modified_at" in requested_df.columns
            else F.lit(None).cast("timestamp")
        )
        escaped_path = F.array_join(F.transform(path_segments, _escape_segment), "/")
        deduplicated_df = requested_df.groupBy("file_path").agg(
            F.min(escaped_path).alias("name"), F.max(modified_at).alias("modified_at")
        )
        landed_df = self.listing().select(
            "file_path", F.col("modified_at").alias("_known")
        )
        is_new = F.col("_known").isNull()
        pending_df = deduplicated_df.join(landed_df, "file_path", "left").where(
            is_new | (F.col("modified_at") > F.col("_known"))
        )
        return (
            pending_df.where(F.col("file_path").isNotNull())
            .withColumn("is_new", is_new)
            .drop("_known")
        )


def _escape_segment(step: Column) -> Column:
    """Escape a path segment to prevent path traversal and keep it portable. Ordinary names are unchanged."""
    encoded = F.concat(F.lit("%"), F.url_encode(step))
    return F.when(step.rlike(r"\A\.{0,2}\z|\A%|[/:\\\x00-\x1F]"), encoded).otherwise(
        step
    )


@dataclass(frozen=True)
class _DownloadWorker:
    """Runs the transfers of one task. Without a server, the input rows must provide ``content``."""

    folder: str
    server: Server | None = None

    def deliver(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        receipts, n_bytes = [], 0
        for row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            try:
                receipts.append(self._land(row))
            except web.TransferError as error:
                failure = {
                    "file_path": row["file_path"],
                    "status": error.status,
                    "error": error.kind,
                }
                yield pa.RecordBatch.from_pylist([failure], _FAILURE_SCHEMA)
                continue
            n_bytes += receipts[-1]["n_bytes"]
            if len(receipts) >= RECEIPT_FILES or n_bytes >= RECEIPT_BYTES:
                self._file_receipts(receipts)
                receipts, n_bytes = [], 0
        if receipts:
            self._file_receipts(receipts)

    def _land(self, row: dict) -> dict:
        landed_as = "".join(
            f"/{_truncate_segment(segment)}" for segment in row["name"].split("/")
        )
        location = f"{self.folder}/files{landed_as}"
        if row["is_new"] and _is_current(location, row["modified_at"]):
            with open_file(location) as file:
                file_stats = _compute_size_and_checksum(
                    iter(partial(file.read, web.CHUNK_SIZE_BYTES), b"")
                )
        elif self.server:
            file_stats = self._download(row["file_path"], location)
        elif row["content"] is None:
            raise web.TransferError(None, "NoContent")
        else:
            file_stats = self._store([row["content"]], location)
        timestamps = {"modified_at": row["modified_at"], "landed_at": datetime.now(UTC)}
        return {
            "file_path": row["file_path"],
            "landed_as": landed_as,
            **file_stats,
            **timestamps,
        }

    def _download(self, file_path: str, location: str) -> dict:
        for attempt in web.pauses(self.server.attempts):
            try:
                return self._store(self.server.stream(file_path), location)
            except web.TransferError as error:
                if error.is_final or attempt == self.server.attempts - 1:
                    raise
        raise ValueError("a download needs at least one attempt")

    def _store(self, chunks: Iterable[bytes], location: str) -> dict:
        file_system, path = resolve_filesystem(location)
        temp_path = resolve_filesystem(f"{self.folder}/_incoming-{uuid.uuid4().hex}")[1]
        try:
            with file_system.open_output_stream(temp_path, compression=None) as file:
                file_stats = _compute_size_and_checksum(chunks, file.write)
        except web.TransferError:
            file_system.delete_file(temp_path)
            raise
        file_system.create_dir(path.rpartition("/")[0])
        file_system.move(temp_path, path)
        return file_stats

    def _file_receipts(self, receipts: list[dict]) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist(receipts, _RECEIPT_SCHEMA), buffer)
        self._store(
            [buffer.getvalue()], f"{self.folder}/receipts/{uuid.uuid4().hex}.parquet"
        )


def _compute_size_and_checksum(
    chunks: Iterable[bytes], on_chunk: Callable[[bytes], object] = len
) -> dict:
    digest, n_bytes = hashlib.sha256(), 0
    for chunk in chunks:
        on_chunk(chunk)
        digest.update(chunk)
        n_bytes += len(chunk)
    return {"n_bytes": n_bytes, "sha256": digest.hexdigest()}


def _is_current(location: str, modified_at: datetime | None) -> bool:
    file_system, path = resolve_filesystem(location)
    info = file_system.get_file_info(path)
    return info.is_file and (modified_at is None or info.mtime >= modified_at)


def _truncate_segment(step: str) -> str:
    """Shorten a path segment to fit file system limits, keeping the suffix that identifies the format."""
    encoded = step.encode()
    return (
        step
        if len(encoded) <= _MAX_SEGMENT_BYTES
        else f"{hashlib.sha256(encoded).hexdigest()}-{step[-40:]}"
    )
