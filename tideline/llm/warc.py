"""Distributed, deterministic writer and reader for WARC 1.1 archives (ISO 28500) of web pages.

An archive is a directory of ``.warc.gz`` files, with one gzip member per record, and a JSON table
``manifest``. Each file is written to a temporary path and renamed once complete. The manifest is
committed last and is the source of truth for readers. Task retries are idempotent (same bytes, same
file names), so neither a lost executor nor a cancelled job can leave a corrupt archive.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline import paths
from tideline.llm.batches import clean_text
from tideline.llm.ordering import range_partition_id, compute_range_boundaries
from tideline.operators.tables import join_null_safe
from tideline.runtime import checkpoint, with_columns_evaluated_once

MANIFEST_SCHEMA = "file string, n_records long, n_bytes long, sha256 string, first_page_id long, last_page_id long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string,"
    " payload binary, record_id string, file string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
# Small inputs use shards below the maximum size so that they are still written in parallel.
_USUAL_SHARDS, _LEAST_SHARD_BYTES = 32, 1 << 20
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 256


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 10**9,
    shard_bytes: int = 4 << 30,
    date: datetime = _EPOCH,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``, ordered by ID.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first is a response record and the rest,
    including duplicate rows, are revisit records. Each task writes an ID range with up to about ``shard_bytes``
    of payload, and rolls over to a new file before exceeding ``file_bytes`` compressed bytes. Only a single
    oversized record can exceed that limit. A skewed ID (including null) with more payload than fits in a shard
    is split across tasks by payload digest. All records are timestamped with ``date``.

    Null html becomes an empty payload, null IDs sort last, and a null url is written as "about:blank".
    Other columns are ignored. Empty input produces an empty archive. Fails if the archive already exists.
    """
    folder = paths.qualify_path(pages.sparkSession, path)
    rows = pages.select(
        F.col("page_id").cast("long"),
        clean_text("url").alias("url"),
        clean_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    metadata = checkpoint(
        rows.withColumn("size", F.length("payload").cast("long")).drop("payload")
    )

    weighted = metadata.withColumn("weight", F.col("size") + 512)
    total_bytes = weighted.agg(F.sum("weight")).first()[0] or 0
    bytes_per_shard = min(
        shard_bytes, max(total_bytes // _USUAL_SHARDS, _LEAST_SHARD_BYTES)
    )
    boundaries = compute_range_boundaries(
        weighted, "page_id", "weight", bytes_per_shard
    )

    # Union revisit marker rows with the pages instead of joining, so payloads are shuffled only once.
    with_markers = rows.unionByName(
        _find_revisits(metadata, min_revisit_bytes), allowMissingColumns=True
    )
    # Catalyst fails on a higher-order function pushed down into a union; using a generator blocks the pushdown.
    shard = range_partition_id(F.col("page_id"), boundaries, F.hex("digest"))
    sharded = with_columns_evaluated_once(
        with_markers, shard=shard, no_id=F.isnull("page_id")
    )
    key_cols = ["shard", "no_id", "page_id", "digest"]
    marker_first_window = (
        Window.partitionBy(*key_cols)
        .orderBy("url")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    records = (
        sharded.repartitionById(max(len(boundaries), 1), "shard")
        .withColumn("original", F.first("original").over(marker_first_window))
        .where(F.col("payload").isNotNull())
        .sortWithinPartitions(*key_cols, "url")
    )
    timestamp = date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_shards,
        folder,
        min_revisit_bytes,
        file_bytes,
        timestamp,
        _ddl_to_arrow_schema(MANIFEST_SCHEMA),
    )
    records.mapInArrow(write_partition, MANIFEST_SCHEMA).write.json(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, which lists each archive file with its size, checksum and ID range."""
    if not paths.is_complete(spark, f"{path}/manifest"):
        raise FileNotFoundError(f"no complete archive at {path}")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/manifest")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive as one row per record, streaming one file per task. Fails on a corrupt or missing file.

    A revisit record has the length and digest of the full payload, the page ID of its response record
    in ``refers_to``, and a null ``payload``.
    """
    manifest = read_manifest(spark, path).select("file", "n_records")
    read_partition = partial(
        _read_files,
        paths.qualify_path(spark, path),
        _ddl_to_arrow_schema(RECORD_SCHEMA),
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _find_revisits(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ID, digest and ``original`` of each page whose payload duplicates that of a page with a lower ID."""
    eligible = metadata.where(F.col("size") >= min_bytes)
    originals = (
        eligible.groupBy("digest")
        .agg(F.min(_page_sort_key()).alias("original"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
    )
    duplicates = join_null_safe(eligible, originals, ["digest"]).where(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    )
    return duplicates.select("page_id", "digest", "original").distinct()


def _page_sort_key() -> Column:
    return F.struct(F.isnull("page_id").alias("no_id"), "page_id", "url")


def _write_shards(
    folder: str,
    min_revisit_bytes: int,
    file_bytes: int,
    date: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[start : start + _BATCH_ROWS]
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    )
    rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for shard, pages in groupby(rows, itemgetter("shard")):
        members = _rolled(
            _build_gzip_members(pages, min_revisit_bytes, date), file_bytes
        )
        for file_index, file_members in groupby(members, itemgetter(0)):
            entry = _write_file(
                folder, f"pages-{shard:06d}-{file_index:05d}.warc.gz", file_members
            )
            yield pa.RecordBatch.from_pylist([entry], schema)


def _build_gzip_members(
    pages: Iterator[dict], min_revisit_bytes: int, date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield the ID and gzip-compressed WARC record of each page."""
    for _, page_group in groupby(pages, itemgetter("page_id", "digest")):
        response = None
        for repeat, page in enumerate(page_group):
            record = _serialize_record(page, repeat, page["original"] or response, date)
            yield page["page_id"], gzip.compress(record, compresslevel=6, mtime=0)
            if response is None and len(page["payload"]) >= min_revisit_bytes:
                response = page


def _rolled(
    members: Iterator[tuple], file_bytes: int
) -> Iterator[tuple[int, int | None, bytes]]:
    """Tag each gzip member with its file index, rolling over to a new file before exceeding ``file_bytes``."""
    file_index = file_size = 0
    for page_id, member in members:
        if file_size and file_size + len(member) > file_bytes:
            file_index, file_size = file_index + 1, 0
        file_size += len(member)
        yield file_index, page_id, member


def _write_file(folder: str, name: str, members: Iterator[tuple]) -> dict:
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
    checksum = hashlib.sha256()
    entry = {"file": name, "n_records": 0, "n_bytes": 0}
    with fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20) as out:
        for _, page_id, member in members:
            out.write(member)
            checksum.update(member)
            entry.setdefault("first_page_id", page_id)
            entry.update(
                last_page_id=page_id,
                n_records=entry["n_records"] + 1,
                n_bytes=entry["n_bytes"] + len(member),
            )
    fs.move(temp_path, f"{root}/{name}")
    return entry | {"sha256": checksum.hexdigest()}


def _serialize_record(
    page: dict, repeat: int, original: dict | None, date: str
) -> bytes:
    payload = page["payload"]
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_headers if original else http_headers + payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"], repeat),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": _sha1_digest(payload),
        "WARC-Block-Digest": _sha1_digest(block),
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["page_id"], page["digest"], 0),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def _make_record_id(page_id: int | None, digest: bytes, repeat: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest.hex()}:{repeat}').urn}>"


def _escape_target_uri(url: str) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters in a URL to prevent header injection."""
    return quote(url, safe=_URL_SAFE_CHARS) or "about:blank"


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def _read_files(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        rows, buffered_bytes, n_records = [], 0, 0
        with fs.open_input_stream(
            f"{root}/{entry['file']}", compression=None
        ) as raw, gzip.open(raw) as stream:
            while row := _read_record(stream, entry["file"]):
                rows.append(row)
                buffered_bytes, n_records = (
                    buffered_bytes + len(row["payload"] or b"") + 1024,
                    n_records + 1,
                )
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} has {n_records} records, and the manifest lists {entry['n_records']}"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_record(stream: BinaryIO, file: str) -> dict | None:
    if not (version := stream.readline()):
        return None
    header_lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    headers = {
        name: value
        for name, _, value in (line.partition(": ") for line in header_lines)
    }
    block = stream.read(int(headers.get("Content-Length", 0)))
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_revisit = headers.get("WARC-Type") == "revisit"
    is_framing_valid = version.startswith(b"WARC/") and stream.read(4) == b"\r\n\r\n"
    is_payload_valid = is_revisit or headers.get("WARC-Payload-Digest") == _sha1_digest(
        payload
    )
    if not (
        is_framing_valid
        and is_payload_valid
        and headers.get("WARC-Block-Digest") == _sha1_digest(block)
    ):
        raise ValueError(f"record {headers.get('WARC-Record-ID')} of {file} is damaged")
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            int(http_headers.rpartition(b"Content-Length: ")[2])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": None if is_revisit else payload,
        "record_id": headers["WARC-Record-ID"],
        "file": file,
    }


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, so files can be streamed rather than loaded into a row."""
    scheme = urlsplit(folder).scheme
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(
        "s3" + folder.removeprefix(scheme) if scheme == "s3a" else folder
    )


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
