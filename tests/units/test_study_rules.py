"""Tests for the protection study rules, using a dataset small enough to verify by hand."""

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df
from tests.support.shapes import box, polygon
from tideline.plans.protection import (
    IncrementalProtectionStore,
    ProtectionStudy,
    publish_protection_overlay,
)
from tideline.plans.territories import audit_exclusions
from tideline.sources.tables import StudySettings

SETTINGS = StudySettings(
    exclude=("Left out",), patches={"Isles": "CCC", "West": "NEVER"}
)


@pytest.fixture(scope="module")
def sea(spark):
    """Return EEZ, EBSA and MPA DataFrames: a row of 4-degree-wide zones crossed by a 1-degree-high EBSA band."""
    zones = [
        ("West", "AAA", "200NM"),
        (None, "BBB", "200NM"),
        ("Isles", None, "200NM"),
        ("Left out", "DDD", "200NM"),
        ("Rock", None, "200NM"),
        ("Near", "EEE", "200nm"),
    ]
    eez_rows = [
        {
            "fid": fid,
            "geoname": name,
            "iso_ter1": code,
            "pol_type": zone_type,
            "geometry": box(4 * fid, 0, 4 * fid + 4, 4),
        }
        for fid, (name, code, zone_type) in enumerate(zones)
    ]
    protected_areas = [
        ("AAA", "All", box(3, 0, 5, 4)),
        ("AAA", "All", box(6, 0, 7, 4)),
        ("AAA", None, box(2, 0, 3.5, 4)),
        ("BBB", "all", box(8, 0, 8.5, 4)),
        ("CCC", "All", box(7.5, 0, 9, 4)),
        ("aaa", "All", box(0, 0, 1, 4)),
        (None, "All", None),
    ]
    mpa_rows = [
        {"fid": fid, "iso3": code, "no_take": no_take, "geometry": shape}
        for fid, (code, no_take, shape) in enumerate(protected_areas)
    ]
    ebsa_rows = [{"fid": fid, "geometry": box(-1, 1, 30, 2)} for fid in (1, 2)]
    return (
        create_df(spark, "eez", eez_rows),
        create_df(spark, "ebsa", ebsa_rows),
        create_df(spark, "mpa", mpa_rows),
    )


def test_matched_areas_count_toward_neighbours_and_unmatched_areas_are_ignored(sea):
    study = ProtectionStudy.prepare(*sea, SETTINGS)
    assert_rows_equal(
        study.matched().select("fid").distinct(), [(0,), (2,), (3,), (4,)]
    )
    assert_rows_equal(
        study.fractions(),
        [
            ("AAA", 4.0, 1.0, 1.5, 2.0, 0.5),
            ("BBB", 4.0, 1.5, 0.0, 1.5, 0.375),
            ("CCC", 4.0, 1.0, 0.5, 1.0, 0.25),
            ("TOTAL", 12.0, 3.5, 2.0, 4.5, 0.375),
        ],
    )


def test_areas_touching_slanted_edge_match_despite_rounding_of_clipped_vertices(spark):
    zone = polygon([(0, 0), (21, 7), (0, 7)])
    touching_shapes = [
        polygon([(3 * y, y), (3 * y, y - 1), (3 * y + 1, y - 1)])
        for y in (n / 8 for n in range(2, 52))
    ]
    eez_df = create_df(
        spark,
        "eez",
        [{"fid": 1, "iso_ter1": "AAA", "pol_type": "200NM", "geometry": zone}],
    )
    ebsa_df = create_df(spark, "ebsa", [{"fid": 1, "geometry": box(0.1, -1, 19.7, 9)}])
    mpa_df = create_df(
        spark,
        "mpa",
        [
            {"fid": fid, "iso3": "AAA", "geometry": shape}
            for fid, shape in enumerate(touching_shapes)
        ],
    )
    assert (
        ProtectionStudy.prepare(eez_df, ebsa_df, mpa_df, SETTINGS)
        .matched()
        .select("fid")
        .distinct()
        .count()
        == 50
    )


def test_overlay_hides_patched_zones_and_resumes_from_saved_layers(spark, sea, output):
    expected = [("AAA", "full", 1.0), ("AAA", "partial", 1.5), ("BBB", "full", 1.5)]
    assert_rows_equal(
        publish_protection_overlay(*sea, SETTINGS, output, hide_patched=True), expected
    )
    assert_rows_equal(spark.read.parquet(f"{output}/uncoded_zones"), [(4, "Rock")])
    eez_df, ebsa_df, mpa_df = sea
    assert_rows_equal(
        publish_protection_overlay(
            eez_df,
            ebsa_df,
            mpa_df.limit(0),
            SETTINGS,
            output,
            resume=True,
            hide_patched=True,
        ),
        expected,
    )


def test_exclusion_audit_reports_every_verdict(spark, sea):
    ebsa_df = create_df(
        spark,
        "ebsa",
        [
            {"fid": 1, "geometry": box(4, 1, 8, 2)},
            {"fid": 2, "geometry": box(13, 1, 14, 2)},
        ],
    )
    assert_rows_equal(
        audit_exclusions(sea[0], ebsa_df, ["West", "Left out", "Rock"]),
        [
            ("West", 0.0, "justified"),
            ("Left out", 1.0, "loses_area"),
            ("Rock", 0.0, "needless"),
            ("Isles", 0.0, "unlisted"),
        ],
    )


def test_incremental_store_skips_already_processed_areas(sea, output):
    eez_df, ebsa_df, mpa_df = sea
    store = IncrementalProtectionStore.create(
        eez_df, ebsa_df, mpa_df.filter("fid = 0"), SETTINGS, output
    )
    store.apply(mpa_df, "first")
    assert_rows_equal(
        store.effect_of("first"),
        [("AAA", 1.0, 2.0, 1), ("BBB", 1.0, 1.5, 1), ("CCC", 0.0, 1.0, 1)],
    )
    store.apply(mpa_df, "second")
    assert_rows_equal(
        store.effect_of("second"),
        [("AAA", 2.0, 2.0, 0), ("BBB", 1.5, 1.5, 0), ("CCC", 1.0, 1.0, 0)],
    )
