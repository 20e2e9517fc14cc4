"""Tests for task sizes, sorts and shuffles when writing and analysing a raster collection."""

import re
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df
from tests.support.netcdf import build_tsm_file
from tests.support.shapes import box
from tideline import runtime
from tideline.plans import exposure, ingest
from tideline.sinks.collection import RasterCollection
from tideline.sinks.tables import MAX_OPEN_FILES, unsorted_writes

JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))
PIXELS_SCHEMA = "variable string, month_start date, file_path string, lon double, lat double, value double"


def tsm_row(month, tile, content):
    return f"/tsm/month/{month:%Y/%m}/01/MON_{month:%Y%m%d}_{tile}.nc", None, content


def make_constant_raster(width, height):
    """Build a raster with a constant value of 2 and one-degree cells starting at longitude and latitude 0."""
    lons, lats = ([n + 0.5 for n in range(length)] for length in (width, height))
    return build_tsm_file([2] * (width * height), lons, lats)


@pytest.mark.parametrize(("n_tiles", "height"), [(256, 16), (1, 4096)])
def test_highly_compressible_month_is_written_by_multiple_tasks(
    spark, output, monkeypatch, n_tiles, height
):
    monkeypatch.setattr(runtime, "TASK_ROWS", 1 << 15)
    files_df = create_df(
        spark,
        "raster_files",
        [
            tsm_row(JANUARY, tile, make_constant_raster(64, height))
            for tile in range(n_tiles)
        ],
    )
    summary_df = ingest.replace_tsm_months(files_df, RasterCollection(spark, output))
    assert_rows_equal(summary_df, [(JANUARY, "added", 0, 1 << 18, 2.0)])
    rows_by_task = Counter()
    for path in Path(output, "data/pixels").rglob("*.parquet"):
        rows_by_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    assert max(rows_by_task.values()) <= 2 * runtime.TASK_ROWS


def test_duplicate_files_count_twice_and_invalid_files_do_not_overwrite(spark, output):
    # The last file is deliberately not valid NetCDF.
    invalid_rows = [
        (None, None, build_tsm_file([1, 2])),
        tsm_row(JANUARY, "A", None),
        tsm_row(MARCH, "A", b"damage"),
    ]
    duplicate_rows = [tsm_row(JANUARY, "B", build_tsm_file([1, 2]))] * 2
    nodata_row = tsm_row(FEBRUARY, "A", build_tsm_file([-999, -999]))
    collection = RasterCollection(spark, output)

    def replace_months(rows):
        return ingest.replace_tsm_months(
            create_df(spark, "raster_files", rows), collection
        )

    assert_rows_equal(replace_months([]), [])
    assert_rows_equal(
        replace_months([*invalid_rows, *duplicate_rows, nodata_row]),
        [(JANUARY, "added", 0, 4, 1.5)],
    )
    assert_rows_equal(replace_months(invalid_rows), [(JANUARY, "kept", 4, 4, 1.5)])
    assert_rows_equal(
        collection.assets().select("month_start"), [(JANUARY,), (JANUARY,), (FEBRUARY,)]
    )


def plan_sorts_pixels(spark, collection):
    """Return whether the physical plan of the only write to the collection's pixel table sorts pixel rows."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    )
    (plan,) = (
        plan
        for plan in plans
        if "WriteFiles" in plan and f"{collection.folder}/data/pixels" in plan
    )
    return any(
        "px#" in columns
        for columns in re.findall(r"^\(\d+\) Sort\b.*\n(.*)", plan, re.MULTILINE)
    )


def test_ingest_archive_writes_pixels_without_sorting(spark, output):
    files_df = create_df(
        spark,
        "raster_files",
        [tsm_row(month, "A", build_tsm_file([1, 2])) for month in (JANUARY, MARCH)],
    )
    collection = RasterCollection(spark, output)
    ingest.ingest_archive(files_df, collection)
    assert not plan_sorts_pixels(spark, collection)


def test_latest_valid_readings_are_written_without_sorting(spark, output):
    original_ts = datetime(2021, 4, 1)
    revised_ts = datetime(2021, 5, 1)
    duplicate_rows = [
        (1, month, px, 0, 2.0, original_ts)
        for px in (0, 1)
        for month in (MARCH, JANUARY)
    ] * 2
    revised_rows = [
        (1, MARCH, 0, 0, 5.0, revised_ts),
        (1, JANUARY, 1, 0, None, revised_ts),
    ]
    unknown_grid_rows = [
        (grid_id, MARCH, 0, 0, 9.0, revised_ts) for grid_id in (None, 2)
    ]
    readings_df = create_df(
        spark, "tsm_pixels", duplicate_rows + revised_rows + unknown_grid_rows
    )
    collection = RasterCollection(spark, output)
    ingest.seed_from_readings(
        readings_df,
        create_df(spark, "grids", [(1, "tsm", None, 0, 0, 1, 1, 2, 1)]),
        collection,
    )
    expected = [(JANUARY, 0.5, 2.0), (MARCH, 0.5, 5.0), (MARCH, 1.5, 2.0)]
    assert_rows_equal(
        collection.pixels().select("month_start", "lon", "value"), expected
    )
    assert not plan_sorts_pixels(spark, collection)


def test_task_writes_all_months_when_exceeding_max_open_files(spark, output):
    months = [date(2000 + n, 1, 1) for n in range(MAX_OPEN_FILES + 4)]
    files_df = create_df(
        spark,
        "raster_files",
        [
            tsm_row(month, tile, build_tsm_file([1, 2]))
            for tile in "AB"
            for month in months
        ],
    )
    summary_df = ingest.replace_tsm_months(files_df, RasterCollection(spark, output))
    assert_rows_equal(summary_df, [(month, "added", 0, 4, 1.5) for month in months])
    assert len(list(Path(output, "data/pixels").rglob("*.parquet"))) == len(months)


def test_failed_write_restores_session_config(spark, configure):
    configure({"spark.sql.maxConcurrentOutputFileWriters": 3})
    with pytest.raises(InterruptedError), unsorted_writes(spark):
        raise InterruptedError
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "3"


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(
        runtime, "size_in_bytes", lambda df: runtime.MAX_BROADCAST_BYTES + 1
    )


def test_zone_join_prunes_file_path_before_shuffle_and_sort(
    spark, without_broadcasts, capsys
):
    pixels_df = create_df(
        spark,
        PIXELS_SCHEMA,
        [("no3", JANUARY, "/nutrients/forecast/a.nc", 0.5, 0.5, 1.0)],
    )
    zones_df = create_df(spark, "zone_id long, geometry binary", [(1, box(0, 0, 1, 1))])
    exposure.series_from_pixels(zones_df, runtime.checkpoint(pixels_df)).explain(
        "formatted"
    )
    operator_inputs = re.findall(
        r"^\(\d+\) (?:Exchange|Sort)\n(.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert any("value#" in columns for columns in operator_inputs) and not any(
        "file_path#" in columns for columns in operator_inputs
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_only_forecasts_are_superseded_and_only_by_valid_hindcasts(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    hindcast, forecast, other = (
        f"/nutrients/{source}/a.nc" for source in ("hindcast", "forecast", "other")
    )
    with_valid_hindcast = [(hindcast, 0.5, 1.0)] * 2 + [
        (forecast, 0.5, 90.0),
        (other, 0.5, 2.0),
        (None, 0.5, 3.0),
    ]
    with_null_hindcast = [
        (hindcast, 1.5, None),
        (forecast, 1.5, 4.0),
        (forecast, 1.5, 4.0),
        ("", 1.5, 6.0),
    ]
    outside_zones = [
        (hindcast, None, 90.0),
        (forecast, float("nan"), 90.0),
        (forecast, 5.5, 90.0),
    ]
    rows = [
        ("no3", JANUARY, path, lon, 0.5, value)
        for path, lon, value in with_valid_hindcast + with_null_hindcast + outside_zones
    ]
    for variable in ("tsm", None):
        rows += [
            (variable, JANUARY, hindcast, 0.5, 0.5, 1.0),
            (variable, JANUARY, forecast, 0.5, 0.5, 3.0),
        ]
    rows.append(("no3", None, forecast, 0.5, 0.5, 7.0))
    zones_df = create_df(
        spark, "zone_id long, geometry binary", [(1, box(0, 0, 2, 1))] * 2 + [(2, None)]
    )
    expected = [
        ("no3", JANUARY, 7, 3.0),
        ("tsm", JANUARY, 2, 2.0),
        (None, JANUARY, 2, 2.0),
        ("no3", None, 1, 7.0),
    ]
    assert_rows_equal(
        exposure.series_from_pixels(zones_df, create_df(spark, PIXELS_SCHEMA, rows)),
        [(1, *row) for row in expected],
    )
    assert_rows_equal(
        exposure.series_from_pixels(zones_df, create_df(spark, PIXELS_SCHEMA, [])), []
    )
