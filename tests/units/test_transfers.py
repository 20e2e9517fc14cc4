"""Tests for listing archives and downloading files. All hosts and credentials are fake, and no server is started."""

import ftplib
import hashlib
import io
import os
import tracemalloc
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.files import read_folder_contents, write_files
from tests.support.frames import create_df
from tideline.plans import archive
from tideline.sinks import landing
from tideline.sinks.landing import LandingZone, Server
from tideline.sources import listing, web
from tideline.sources.listing import list_files
from tideline.storage import Entry


def make_request_batches(*paths):
    rows = [
        {"file_path": path, "name": path[1:], "modified_at": None, "is_new": True}
        for path in paths
    ]
    return [pa.RecordBatch.from_pylist(rows)]


def test_listing_finds_all_files_and_prunes_unmatched_folders(
    spark, tmp_path, monkeypatch, output
):
    contents_by_name = {
        "empty_202201.nc": b"",
        "_hidden_202201.nc": b"a",
        ".dot 100%#?_202201.nc": b"bc",
    }
    files = {
        f"/nutrients/hindcast/2022/{name}": content
        for name, content in contents_by_name.items()
    }
    unmatched_folders = [
        "tsm/month",
        "nutrients/other/2022",
        "nutrients/hindcast/2021",
        "nutrients/hindcast/2022/old",
    ]
    remote_dir = write_files(
        tmp_path / "remote",
        files | {f"{folder}/a_202201.nc": b"x" for folder in unmatched_folders},
    )
    original_list_folder = listing.list_folder

    def list_allowed_folder(location):
        if not "/nutrients/hindcast/2022".startswith(location.partition("/remote")[2]):
            raise PermissionError(location)
        return original_list_folder(location)

    monkeypatch.setattr(listing, "list_folder", list_allowed_folder)
    report_df = archive.download_nutrients(
        spark, Server(f"file://{remote_dir}"), output, years=[2022]
    )
    assert_rows_equal(
        report_df.select("file_path", "ok", "n_bytes"),
        [(path, True, len(files[path])) for path in files],
    )
    assert read_folder_contents(f"{output}/landed/files") == {
        f"hindcast/{name}": content for name, content in contents_by_name.items()
    }


def test_folders_at_same_depth_are_listed_in_parallel(spark, tmp_path):
    paths = [f"/{year}/{month}/a.nc" for year in range(4) for month in range(12)]
    folder = write_files(tmp_path, dict.fromkeys([*paths, "/0/notes.txt"], b""))
    files_df = list_files(spark, folder, "*.nc", connections=6)
    rows = files_df.select("file_path", F.spark_partition_id()).collect()
    assert (
        sorted(path for path, _ in rows) == sorted(paths)
        and len({partition_id for _, partition_id in rows}) == 6
    )


@pytest.mark.parametrize("is_modern", [True, False])
def test_ftp_listing_with_and_without_mlsd_support(monkeypatch, is_modern):
    calls = []

    class StubFTP(ftplib.FTP):
        def connect(self, *args):
            calls.append(args)

        login = connect

        def pwd(self):
            return "/here"

        def cwd(self, name):
            if name.endswith(".nc"):
                raise ftplib.error_perm("550")
            calls.append(name)

        def nlst(self):
            return ["a.nc", "2022"]

        def mlsd(self):
            if not is_modern:
                raise ftplib.error_perm("500")
            facts = {"type": "file", "size": "7", "modify": "20220102030405.678"}
            return [(".", {"type": "cdir"}), ("a.nc", facts), ("2022", {"type": "dir"})]

    monkeypatch.setattr(ftplib, "FTP", StubFTP)
    expected_metadata = (
        (7, datetime(2022, 1, 2, 3, 4, 5, tzinfo=UTC)) if is_modern else (None, None)
    )
    entries = web.list_ftp_folder(
        "ftp://someone:made%20up@host.example/pub", "/nutrients"
    )
    assert entries == [
        Entry("a.nc", False, *expected_metadata),
        Entry("2022", True, None, None),
    ]
    assert calls[:3] == [
        ("host.example", 21),
        ("someone", "made up"),
        "./pub/nutrients",
    ]


def test_large_download_is_streamed_with_bounded_memory(tmp_path, output):
    body = bytes(range(256)) * (1 << 17)
    worker = landing._DownloadWorker(
        output, Server(f"file://{write_files(tmp_path, {'big': body})}")
    )
    os.makedirs(output)
    tracemalloc.start()
    failures = list(worker.deliver(make_request_batches("/big")))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not failures and peak_bytes < len(body) / 8
    assert pq.read_table(f"{output}/receipts")["sha256"].to_pylist() == [
        hashlib.sha256(body).hexdigest()
    ]


def test_truncated_download_is_retried_and_leaves_no_partial_file(output, monkeypatch):
    response_bodies = {"a": [b"wh", b"whole"], "b": [b"wh", b"who"]}

    def fake_urlopen(url, timeout):
        response = io.BytesIO(response_bodies[url[-1]].pop(0))
        response.headers = {"Content-Length": "5"}
        return response

    monkeypatch.setattr(web.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(web, "pauses", range)
    os.makedirs(output)
    server = Server("https://someone:made-up@host.example", attempts=2)
    (failure,) = landing._DownloadWorker(output, server).deliver(
        make_request_batches("/a", "/b")
    )
    assert failure.to_pylist() == [
        {"file_path": "/b", "status": None, "error": "IncompleteRead"}
    ]
    assert {
        path: data
        for path, data in read_folder_contents(output).items()
        if "receipts" not in path
    } == {"files/a": b"whole"}
    assert "made-up" not in repr(server)


def test_interrupted_fetch_resumes_with_remaining_files_only(
    spark, tmp_path, output, monkeypatch
):
    paths = [f"/{number}" for number in range(9)]
    original_stream = Server.stream
    server = Server(
        f"file://{write_files(tmp_path / 'remote', dict.fromkeys(paths, b'first'))}",
        connections=1,
    )
    requests_df = create_df(spark, "file_path string", [(path,) for path in paths * 2])
    landing_zone = LandingZone(spark, output)

    def failing_stream(self, file_path):
        if len(os.listdir(f"{output}/files")) == 5:
            raise InterruptedError("stopped by the test")
        return original_stream(self, file_path)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Server, "stream", failing_stream)
        patch.setattr(landing, "RECEIPT_FILES", 2)
        landing_zone.fetch(requests_df, server)
    assert landing_zone.listing().count() == 4
    write_files(tmp_path / "remote", dict.fromkeys(paths, b"second try"))
    assert landing_zone.fetch(requests_df, server).count() == 0
    assert_rows_equal(
        landing_zone.listing().groupBy("n_bytes").count(), [(5, 5), (10, 4)]
    )


def test_spark_job_count_is_independent_of_file_count(spark, tmp_path):
    server = Server(
        f"file://{write_files(tmp_path / 'remote', {str(number): b'x' for number in range(1500)})}"
    )

    def count_fetch_jobs(n_files):
        spark.sparkContext.setJobGroup(
            folder := str(tmp_path / str(n_files)), "download"
        )
        LandingZone(spark, folder).fetch(
            spark.range(n_files).selectExpr("'/' || id AS file_path"), server
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(os.listdir(f"{folder}/files")) == n_files
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder))

    assert count_fetch_jobs(10) == count_fetch_jobs(1500)


def test_partitions_per_host_do_not_exceed_connection_limit(spark):
    urls_df = spark.range(3000).selectExpr(
        "format_string('https://u%d:made-up@host%d.example/%d', id, id % 5, id) AS url"
    )
    host_partitions_df = (
        web.repartition_by_host(urls_df, "url", 3)
        .select(F.regexp_extract("url", "host.", 0), F.spark_partition_id())
        .distinct()
    )
    assert_rows_equal(
        host_partitions_df.toDF("host", "task").groupBy("host").count(),
        [(f"host{number}", 3) for number in range(5)],
    )


def test_unsafe_paths_cannot_escape_landing_zone(spark, output):
    paths = ["/../../up", "/a//b", "/a/b", "/%", "/a:b", "/" + "é" * 200 + ".nc"]
    files_df = create_df(
        spark, "source_files", [(path, path.encode()) for path in paths]
    )
    landing_zone = LandingZone(spark, output)
    assert landing_zone.fetch(files_df, files_df).count() == 0
    assert sorted(read_folder_contents(f"{output}/files").values()) == sorted(
        path.encode() for path in paths
    )
    assert all(
        Path(row.location[5:]).read_text() == row.file_path
        for row in landing_zone.listing().collect()
    )


def test_mirror_syncs_changed_files_and_audit_reports_every_discrepancy(spark, output):
    old_mtime = datetime(2022, 1, 1, tzinfo=UTC)
    new_mtime = datetime(2023, 1, 1, tzinfo=UTC)
    initial_rows = [
        (f"/a/{name}", old_mtime, b"1")
        for name in ("same", "revised", "outdated", "withdrawn", "damaged")
    ]
    updated_rows = [
        ("/a/same", old_mtime, b"unseen"),
        ("/a/revised", new_mtime, b"22"),
        ("/a/outdated", new_mtime, None),
        initial_rows[-1],
    ]
    for rows in (initial_rows, [*updated_rows, ("/failed", new_mtime, None)]):
        archive.mirror_archive(spark, create_df(spark, "raster_files", rows), output)
    write_files(f"{output}/landed/files", {"a/damaged": b"", "stray": b""})
    discrepancies = [
        ("/a/outdated", 1),
        ("/a/withdrawn", 1),
        ("/a/damaged", 1),
        ("/failed", None),
        ("/stray", None),
    ]
    expected = [(path, path.rpartition("/")[2], size) for path, size in discrepancies]
    expected += [("/a/same", "mirrored", 1), ("/a/revised", "mirrored", 2)]
    assert_rows_equal(archive.audit_mirror(spark, output).drop("sha256"), expected)
