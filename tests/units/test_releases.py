"""Tests for atomic, versioned releases across a collection's tables."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df
from tests.support.netcdf import build_tsm_file
from tests.support.shapes import box
from tests.support.stages import shuffles
from tideline import paths, runtime
from tideline.plans import ingest, releases
from tideline.plans.monitoring import ZoneSeriesTable
from tideline.sinks.collection import RasterCollection
from tideline.sinks.releases import VersionedTables

JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))


def day(day_of_month):
    return datetime(2022, 1, day_of_month, tzinfo=UTC)


def test_failure_before_manifest_commit_leaves_all_tables_unchanged(
    spark, output, monkeypatch
):
    collection = RasterCollection(spark, output)

    def ingest_file(name):
        files_df = create_df(
            spark,
            "raster_files",
            [(f"/tsm/month/2021/01/01/{name}", day(1), build_tsm_file([1, 2]))],
        )
        ingest.ingest_tsm(
            create_df(spark, "source_files", [("list.csv", name.encode())]),
            files_df,
            collection,
        )

    def collect_file_tags(snapshot):
        dfs = [
            df.select("file_path")
            for df in (snapshot.pixels(), snapshot.overviews(), snapshot.assets())
        ]
        return "".join(
            row.file_path[-4] for row in dfs[0].union(dfs[1]).union(dfs[2]).collect()
        )

    def raise_interrupted(*args):
        raise InterruptedError("stopped by the test")

    ingest_file("MON_202101_a.nc")
    first_snapshot = collection.at()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(paths, "create_once", raise_interrupted)
        ingest_file("MON_202101_b.nc")
    assert collect_file_tags(collection.at()) == "a" * 7
    ingest_file("MON_202101_b.nc")
    assert (
        collect_file_tags(collection.at()),
        collect_file_tags(first_snapshot),
        collection.at(1),
    ) == ("b" * 7, "a" * 7, first_snapshot)
    with pytest.raises(LookupError):
        collection.at(3)


def test_publish_rewrites_only_changed_months_and_is_idempotent(spark, output):
    initial = [
        (1, month, px, 0, 2.0, day(1))
        for month in (JANUARY, FEBRUARY, MARCH)
        for px in (0, 1)
    ]
    updates = [
        (1, JANUARY, 0, 0, 4.0, day(5)),
        (1, JANUARY, 1, 0, 2.0, day(5)),
        (7, JANUARY, 0, 0, 9.0, day(5)),
    ]
    retractions = [
        (1, FEBRUARY, px, 0, value, day(5)) for px, value in enumerate([None, -999.0])
    ]
    deliveries_df = create_df(spark, "tsm_pixels", initial + updates * 2 + retractions)
    collection = RasterCollection(spark, output)
    grids_df = create_df(spark, "grids", [(1, "tsm", None, 0, 0, 1, 1, 2, 1)])

    def publish_both_releases():
        release_numbers = [
            releases.publish_tsm(
                deliveries_df, grids_df, collection, cutoff
            ).release.number
            for cutoff in (day(5), None)
        ]
        return release_numbers, set(Path(output).rglob("*"))

    assert (
        publish_both_releases()
        == publish_both_releases()
        == ([1, 2], set(Path(output).rglob("*")))
    )
    expected = [
        (1, month, 2, 1, 4, 2.0, 2.0, 2, 0, 0) for month in (JANUARY, FEBRUARY, MARCH)
    ]
    expected += [
        (2, JANUARY, 3, 2, 8, 5.0, 6.0, 1, 1, 0),
        (2, FEBRUARY, 0, 0, 0, None, None, 0, 0, 2),
    ]
    assert_rows_equal(
        releases.release_history(collection),
        [*expected, (2, MARCH, 2, 1, 4, 2.0, 2.0, 0, 0, 0)],
    )
    assert len(list(Path(output).glob(f"data/pixels/*/*/month_start={MARCH}"))) == 1
    assert_rows_equal(
        collection.pixels().filter("value > 2").select("lon", "value"),
        [(0.5, 4.0), (None, 9.0)],
    )


def test_publish_retries_on_top_of_concurrent_commit(spark, output, monkeypatch):
    tables = VersionedTables(spark, output, {"rows": "key string, value int"}, ["key"])
    create_once = paths.create_once

    def publish(key):
        return tables.publish(
            {"rows": create_df(spark, "key string, value int", [(key, 1)])}, {key: None}
        )

    def create_after_concurrent_commit(*args):
        monkeypatch.undo()
        publish("quick")
        return create_once(*args)

    monkeypatch.setattr(paths, "create_once", create_after_concurrent_commit)
    release = publish("a/slow=1")
    assert release.number == 2
    assert_rows_equal(tables.read("rows", release), [("quick", 1), ("a/slow=1", 1)])


def test_restore_is_zero_copy_and_reversible(spark, output):
    tables = VersionedTables(spark, output, {"rows": "key string, value int"}, ["key"])
    first_release = tables.publish(
        {"rows": create_df(spark, "key string, value int", [("a", 1)])}, {"a": "old"}
    )
    updated_rows = [("a", 2), ("b", 2)]
    tables.publish(
        {"rows": create_df(spark, "key string, value int", updated_rows)},
        {"a": "new", "b": "new"},
        "bad",
    )
    data_files = set(Path(output, "data").rglob("*"))
    restored = tables.restore(1)
    assert (restored.number, restored.stamps) == (
        3,
        first_release.stamps,
    ) and tables.restore(1) == restored
    assert_rows_equal(tables.read("rows", tables.release()), [("a", 1)])
    assert_rows_equal(tables.read("rows", tables.restore("bad")), updated_rows)
    assert set(Path(output, "data").rglob("*")) == data_files
    with pytest.raises(LookupError):
        tables.restore(9)


def test_zone_series_refreshes_incrementally_after_releases_rollbacks_and_zone_changes(
    spark, tmp_path
):
    rows = [
        (1, month, px, 0, 2.0 + px, day(1))
        for month in (JANUARY, FEBRUARY)
        for px in (0, 1)
    ]
    deliveries_df = create_df(
        spark,
        "tsm_pixels",
        [*rows, (1, FEBRUARY, 0, 0, 7.0, day(5)), (1, MARCH, 0, 0, 1.0, day(5))],
    )
    grids_df = create_df(spark, "grids", [(1, "tsm", None, 0, 0, 1, 1, 2, 1)])
    collection = RasterCollection(spark, tmp_path)
    first_snapshot, second_snapshot = (
        releases.publish_tsm(deliveries_df, grids_df, collection, cutoff)
        for cutoff in (day(5), None)
    )

    def refresh_series(snapshot, east=2):
        zones_df = create_df(
            spark, "zone_id long, geometry binary", [(1, box(0, 0, east, 1)), (2, None)]
        )
        series_df = ZoneSeriesTable(spark, f"{tmp_path}/series").refresh(
            zones_df, snapshot
        )
        return series_df.select("month_start", "value", "release_no")

    assert_rows_equal(
        refresh_series(first_snapshot, east=1), [(JANUARY, 2.0, 1), (FEBRUARY, 2.0, 1)]
    )
    assert_rows_equal(
        refresh_series(first_snapshot), [(JANUARY, 2.5, 1), (FEBRUARY, 2.5, 1)]
    )
    # Corrupt January's pixel file so the test fails if that partition is read again.
    (january_file,) = tmp_path.glob(
        f"data/pixels/*/*/month_start={JANUARY}/*/*.parquet"
    )
    january_file.write_bytes(b"unreadable")
    for _ in range(2):
        assert_rows_equal(
            refresh_series(second_snapshot),
            [(JANUARY, 2.5, 1), (FEBRUARY, 5.0, 2), (MARCH, 1.0, 2)],
        )
    assert_rows_equal(
        refresh_series(collection.restore(1)), [(JANUARY, 2.5, 1), (FEBRUARY, 2.5, 3)]
    )
    assert len(list(tmp_path.glob("series/releases/*.json"))) == 4


def test_publish_and_release_history_limit_rows_per_task(spark, output, monkeypatch):
    monkeypatch.setattr(runtime, "TASK_ROWS", 512, raising=False)
    rows = [
        (1, JANUARY, px, py, float(n), day(n))
        for px in range(64)
        for py in range(32)
        for n in (1, 3)
    ]
    deliveries_df = create_df(spark, "tsm_pixels", rows)
    collection = RasterCollection(spark, output)
    with shuffles(spark) as stages:
        for cutoff in (day(2), None):
            releases.publish_tsm(
                deliveries_df, create_df(spark, "grids", []), collection, cutoff
            )
        assert_rows_equal(
            releases.release_history(collection),
            [
                (1, JANUARY, 2048, 1, 680, 1.0, 1.0, 2048, 0, 0),
                (2, JANUARY, 2048, 1, 680, 3.0, 3.0, 0, 2048, 0),
            ],
        )
    assert 0 < max(stage.rows_read / stage.tasks for stage in stages) <= 512
