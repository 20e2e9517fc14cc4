"""Tests for writing and comparing file snapshots of registry editions. All URLs and response bodies are synthetic."""

import json
import time
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.files import read_folder_contents, write_files
from tests.support.frames import create_df, create_layer_df
from tests.support.shapes import box, parse_rings
from tideline.functions import geometry as geo
from tideline.operators import overlay
from tideline.plans import editions
from tideline.plans.editions import write_edition_snapshot
from tideline.runtime import checkpoint
from tideline.sources.tables import StudySettings


def test_snapshot_writes_one_file_per_url_and_overwrites_previous_edition(
    spark, output
):
    def make_responses(version, count):
        timestamp = datetime(2020 + version, 1, 1, tzinfo=UTC)
        return [
            (
                n,
                f"https://registry.example/{n}/a.geojson",
                timestamp,
                200,
                b"x" * n * version,
            )
            for n in range(count)
        ]

    for rows in (make_responses(1, 30), make_responses(2, 20)):
        write_edition_snapshot(create_df(spark, "web_responses", rows), output)
        written_bodies = [
            content
            for name, content in read_folder_contents(output).items()
            if "_SUCCESS" not in name
        ]
        assert sorted(written_bodies) == [body for *_, body in rows]


def test_task_commits_files_without_waiting_for_other_tasks(spark, output, monkeypatch):
    @F.udf("binary")
    def wait_for_first_file(_):
        deadline = time.monotonic() + 20
        while (
            not (committed_files := list(Path(output).glob("*.geojson")))
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        return committed_files[0].read_bytes() if committed_files else b""

    last_task_df = spark.range(1, numPartitions=1).select(
        F.lit("seen"), wait_for_first_file("id")
    )
    monkeypatch.setattr(
        editions,
        "checkpoint",
        lambda files_df: checkpoint(files_df).union(last_task_df),
    )
    response = (
        1,
        "https://registry.example/a.geojson",
        datetime(2021, 1, 1, tzinfo=UTC),
        200,
        b"body",
    )
    write_edition_snapshot(create_df(spark, "web_responses", [response]), output)
    assert read_folder_contents(output)["seen"] == b"body"


def test_shared_geometries_are_unioned_once_and_overlaps_count_once(
    spark, tmp_path, output, monkeypatch
):
    def write_edition(name, *lon_ranges):
        geometries = [
            {"type": "MultiPolygon", "coordinates": parse_rings(box(west, 0, east, 1))}
            for west, east in lon_ranges
        ]
        bodies = [
            json.dumps({"type": "Feature", "geometry": geometry}).encode()
            for geometry in geometries
        ]
        return write_files(
            tmp_path / name, {f"{n}.geojson": body for n, body in enumerate(bodies)}
        )

    def spy_masks(*args, **kwargs):
        captured_masks.append(original_masks(*args, **kwargs))
        return captured_masks[-1]

    original_masks, captured_masks = overlay.masks, []
    monkeypatch.setattr(overlay, "masks", spy_masks)
    shared_ranges = (0, 0.25), (1, 2)
    old_path = write_edition(
        "old", *shared_ranges, (0.125, 0.5), (1.25, 1.5), (2, 2.5), (4, 4.5)
    )
    new_path = write_edition(
        "new",
        *shared_ranges,
        (0.375, 0.75),
        (1.5, 1.75),
        (3, 3.25),
        (4, 4.25),
        (4.25, 4.5),
    )
    eez_ranges = {
        "AAA": (0, 1),
        "BBB": (1, 2),
        "CCC": (2, 3),
        "DDD": (3, 4),
        "EEE": (4, 4.75),
        "FFF": (4.75, 6),
    }
    zones = [
        {"iso_ter1": code, "pol_type": "200NM", "geometry": box(w, 0, e, 1)}
        for code, (w, e) in eez_ranges.items()
    ]
    other_inputs = (
        create_df(spark, "eez", zones),
        create_layer_df(spark, [box(0.625, 0, 1, 1)]),
        StudySettings(),
    )
    assert_rows_equal(
        editions.compare_editions(spark, old_path, new_path, *other_inputs, output),
        [
            ("AAA", 0.5, 0.625, 0.25, 0.125, 0.125),
            ("BBB", 1.0, 1.0, 0.0, 0.0, 0.0),
            ("CCC", 0.5, 0.0, 0.0, 0.5, 0.0),
            ("DDD", 0.0, 0.25, 0.25, 0.0, 0.25),
            ("EEE", 0.5, 0.5, 0.0, 0.0, 0.0),
        ],
    )
    masks_df = captured_masks[0].drop("cell")
    areas = masks_df.agg(*[F.sum(geo.area(name)) for name in masks_df.columns]).first()
    # Areas of the geometries in both editions, in the old edition only, and in the new edition only.
    assert sum(areas) == 1.25 + 1.625 + 1.375
