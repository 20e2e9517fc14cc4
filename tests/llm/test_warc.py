import gzip
import hashlib
import zlib
from base64 import b32encode
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from tests.llm.support import collect_sorted, random_text
from tests.support.frames import create_df
from tideline.llm import queries, warc
from tideline.llm.batches import read_table

PAGES_SCHEMA = "page_id long, url string, html string"
ROWS = [
    (n, f"https://example.org/{n}", random_text(Random(n % 90 * (n % 3)), 150))
    for n in range(300)
]
SMALL_SIZE_OPTIONS = {"file_bytes": 9_000, "shard_bytes": 60_000}


def digest(content):
    return b32encode(hashlib.sha1(content).digest()).decode()


def read_warc_files(directory):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(directory).glob("*.warc.gz"))
    }


def parse_warc_records(content):
    """Yield (headers, block) pairs using standard WARC framing: one gzip member per record."""
    while content:
        decompressor = zlib.decompressobj(31)
        header_bytes, _, body = decompressor.decompress(content).partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode("ascii").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        yield headers, body[:-4]
        content = decompressor.unused_data


def test_query_round_trips_every_page(spark, data_dir):
    first_id_by_payload, expected = {}, []
    for page in collect_sorted(read_table(spark, data_dir, "pages"), "page_id"):
        payload = (page.html or "").encode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page.page_id,
                len(payload),
                digest(payload),
                record_type,
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page.page_id)
    assert [
        row[:5]
        for row in collect_sorted(queries.warc_round_trip(spark, data_dir), "page_id")
    ] == expected


def test_writes_sorted_size_limited_valid_files_with_manifest(spark, output):
    warc.write_warc(create_df(spark, PAGES_SCHEMA, ROWS), output, **SMALL_SIZE_OPTIONS)
    files = read_warc_files(output)
    manifest = warc.read_manifest(spark, output).collect()
    assert len({name[:12] for name in files}) > 5 and any(
        name.endswith("2.warc.gz") for name in files
    )
    assert max(map(len, files.values())) <= 9_000 and not list(
        Path(output).glob(".*.open")
    )
    checksums = {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert {row.file: row.sha256 for row in manifest} == checksums
    records = [
        record for content in files.values() for record in parse_warc_records(content)
    ]
    payloads = {}
    for (headers, block), (_, url, html) in zip(records, ROWS, strict=True):
        payloads[headers["WARC-Record-ID"]] = block.partition(b"\r\n\r\n")[2]
        assert (
            payloads[headers.get("WARC-Refers-To", headers["WARC-Record-ID"])]
            == html.encode()
        )
        assert (
            headers["WARC-Target-URI"] == url
            and headers["WARC-Block-Digest"] == f"sha1:{digest(block)}"
        )
        assert headers["WARC-Payload-Digest"] == f"sha1:{digest(html.encode())}"
    assert len(payloads) == len(ROWS) and sum(map(bool, payloads.values())) == len(
        {row[2] for row in ROWS}
    )


def test_output_is_deterministic_across_shuffles_and_task_retries(
    spark, tmp_path, monkeypatch
):
    warc.write_warc(
        create_df(spark, PAGES_SCHEMA, ROWS), f"{tmp_path}/first", **SMALL_SIZE_OPTIONS
    )
    original_rolled = warc._rolled

    def fail_on_first_attempt(members, file_bytes):
        for member in original_rolled(members, file_bytes):
            yield member
            if member[0] == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up failure")

    monkeypatch.setattr(warc, "_rolled", fail_on_first_attempt)
    warc.write_warc(
        create_df(spark, PAGES_SCHEMA, ROWS[::-1]).repartition(11),
        f"{tmp_path}/second",
        **SMALL_SIZE_OPTIONS,
    )
    assert list(tmp_path.glob("second/.*.open"))
    assert read_warc_files(tmp_path / "first") == read_warc_files(tmp_path / "second")


def test_handles_nulls_duplicates_small_payloads_and_column_collisions(spark, output):
    html_with_delimiters = "é\r\n\r\nWARC/1.1\r\n"
    long_html = "x" * 3_000_000
    rows = [
        (None, "u", html_with_delimiters),
        (2, "b\r\nWARC-Type: x", html_with_delimiters),
        (1, None, html_with_delimiters),
        (1, None, html_with_delimiters),
    ]
    rows += [(3, "u", None), (4, "u", ""), (4, "u", ""), (5, "u", long_html)]
    warc.write_warc(
        create_df(spark, PAGES_SCHEMA, rows).withColumn("digest", F.lit(1)),
        output,
        min_revisit_bytes=1,
    )
    actual = [row[:5] for row in warc.read_warc(spark, output).collect()]
    assert actual == [
        (1, "about:blank", "response", None, 16),
        (1, "about:blank", "revisit", 1, 16),
        (2, "b%0D%0AWARC-Type:%20x", "revisit", 1, 16),
        (3, "u", "response", None, 0),
        *[(4, "u", "response", None, 0)] * 2,
        (5, "u", "response", None, 3_000_000),
        (None, "u", "revisit", 1, 16),
    ]


def test_handles_empty_existing_missing_and_corrupt_archives(spark, tmp_path):
    warc.write_warc(create_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/empty")
    assert warc.read_warc(spark, f"{tmp_path}/empty").collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_warc(create_df(spark, PAGES_SCHEMA, ROWS), f"{tmp_path}/empty")
    with pytest.raises(FileNotFoundError):
        warc.read_warc(spark, f"{tmp_path}/missing")
    warc.write_warc(
        create_df(spark, PAGES_SCHEMA, [(1, "u", "true")]), f"{tmp_path}/one page"
    )
    (path,) = tmp_path.glob("one page/*.warc.gz")
    # The payload is deliberately corrupted.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"true", b"fake"))
    )
    with pytest.raises(PythonException, match="damaged"):
        warc.read_warc(spark, f"{tmp_path}/one page").collect()


def test_null_and_skewed_ids_are_sharded_with_identical_output(spark, tmp_path):
    rows = [
        (
            [n, 7, None][n % 3],
            f"https://example.org/{n}",
            random_text(Random(n % 200), 150),
        )
        for n in range(300)
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, rows + rows[:9])
    warc.write_warc(pages_df, f"{tmp_path}/whole")
    warc.write_warc(pages_df, f"{tmp_path}/spread", shard_bytes=25_000)
    assert (
        max(
            row.n_records
            for row in warc.read_manifest(spark, f"{tmp_path}/spread").collect()
        )
        < 35
    )
    assert b"".join(read_warc_files(tmp_path / "spread").values()) == b"".join(
        read_warc_files(tmp_path / "whole").values()
    )
