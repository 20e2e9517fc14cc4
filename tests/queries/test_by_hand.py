"""Test queries on small inputs against hand-computed results."""

import math
from datetime import UTC, date, datetime

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df, write_tables
from tests.support.shapes import EMPTY, box, multipolygon, polygon, rectangle_ring
from tideline.plans.registry import refresh_documents
from tideline.queries import exposure, pixels, registry, seagrass

EARLY = datetime(2022, 1, 1, 23, tzinfo=UTC)
LATE = datetime(2022, 6, 1, tzinfo=UTC)
# A 4x1 total suspended matter (TSM) grid and a 2x1 nutrient grid share the same extent. The zone covers the
# pixel centres in the western half.
GRIDS = [(1, "tsm", None, 0, 1, 1, -1, 4, 1), (2, "nutrient", None, 0, 0, 2, 1, 2, 1)]
ZONE = {"zone_id": 7, "source_file": "a", "iso3": "AAA", "geometry": box(0, 0, 1.5, 1)}


def month(year, month_number):
    return date(year, month_number, 1)


def tsm(values, px=0, delivered_at=EARLY):
    return [
        (1, month(*year_month), px, 0, value, delivered_at)
        for year_month, value in values.items()
    ]


def make_nitrate_bands(values, px=0, bands=range(1, 6)):
    """Build one nitrate row per month and band, such that bands 1-5 average to the given value."""
    return [
        (2, month(*year_month), band, px, 0, value + band - 3, None, None, EARLY)
        for year_month, value in values.items()
        for band in bands
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        return query(
            spark,
            write_tables(
                tmp_path, **{"grids": GRIDS, "seagrass_zones": [ZONE], **tables}
            ),
        )

    return run_query


def test_georeferencing_uses_the_latest_valid_reading(run):
    rows = tsm({(2020, 1): 1, (2020, 2): 2}, 3) + tsm(
        {(2020, 1): 5, (2020, 2): -999}, 3, LATE
    )
    georeferenced_df = run(pixels.georeferenced_tsm, tsm_pixels=rows).select(
        "month_start", "lon", "lat", "tsm"
    )
    assert_rows_equal(georeferenced_df, [(month(2020, 1), 3.5, 0.5, 5.0)])


def test_coverage_report_classifies_monthly_rows_into_four_categories(run):
    year_month = (2021, 11)
    rows = (
        tsm({year_month: 1}) * 3
        + tsm({year_month: 2}, 0, LATE)
        + tsm({year_month: math.nan}, 1)
        + tsm({year_month: None}, 2)
    )
    report_df = run(pixels.raster_coverage_report, tsm_pixels=rows)
    assert report_df.count() == 120
    expected = [
        (1, month(*year_month), 6, 2, 1, 2, 1, 31),
        (1, month(2021, 12), 0, 0, 0, 0, 0, None),
    ]
    assert_rows_equal(report_df.filter("month_start >= date '2021-11-01'"), expected)


def test_regridding_requires_all_five_nitrate_bands(run):
    tsm_rows = tsm({(2020, 1): 1}) + tsm({(2020, 1): 4}, 1) + tsm({(2020, 1): 8}, 3)
    nutrient_rows = make_nitrate_bands(
        {(2020, 1): 10, (2020, 2): 10}
    ) + make_nitrate_bands({(2020, 1): 20}, 1, bands=(1, 2, 3, 4, 6))
    expected = [
        (2, 0, 0, month(2020, 1), 2, 2.5, 10.0),
        (2, 1, 0, month(2020, 1), 1, 8.0, None),
    ]
    assert_rows_equal(
        run(
            pixels.tsm_regrid_to_nutrients,
            tsm_pixels=tsm_rows,
            nutrient_pixels=nutrient_rows,
        ),
        expected,
    )


def test_protection_applies_from_designation_year(run):
    mpa_rows = [
        {"fid": 1, "no_take": "All", "status_yr": 2021, "geometry": box(0, 0, 0.5, 1)},
        {"fid": 2, "no_take": "all", "status_yr": 0, "geometry": box(0, 0, 2, 1)},
    ]
    rows = (
        tsm({(2020, 1): 12, (2021, 1): 10, (2021, 2): 14})
        + tsm({(2020, 1): 2}, 1)
        + tsm({(2020, 1): 3}, 2)
    )
    expected = [
        (2020, "partial", 2, 2, 7.0, 0.5),
        (2020, "none", 1, 1, 3.0, 0.0),
        (2021, "full", 2, 1, 12.0, 0.5),
    ]
    assert_rows_equal(
        run(pixels.tsm_by_protection_class, tsm_pixels=rows, mpa=mpa_rows), expected
    )


def test_year_over_year_change_is_null_after_missing_year(run):
    rows = tsm({(2017, 1): 1, (2017, 2): 5, (2018, 6): 7, (2020, 1): 9}) + tsm(
        {(2017, 1): 5}, 1
    )
    overlapping_zones = [ZONE, ZONE | {"zone_id": 8, "geometry": box(0, 0, 1, 1)}]
    expected = [
        ("AAA", "tsm", *stats)
        for stats in [(2017, 2, 4.0, None), (2018, 1, 7.0, 3.0), (2020, 1, 9.0, None)]
    ]
    assert_rows_equal(
        run(
            exposure.country_annual_exposure,
            tsm_pixels=rows,
            seagrass_zones=overlapping_zones,
        ),
        expected,
    )


def test_zonal_means_include_boundary_pixels_and_empty_months(run):
    rows = (
        tsm({(2020, 1): 1, (2020, 2): -999})
        + tsm({(2020, 1): 4}, 1)
        + tsm({(2020, 1): 50}, 2)
    )
    means_df = run(
        exposure.zonal_mean_tsm,
        tsm_pixels=rows,
        seagrass_zones=[ZONE, {"zone_id": 8, "source_file": "a"}],
    )
    assert means_df.filter("n_pixels = 0 AND mean_tsm IS NULL").count() == 239
    assert_rows_equal(
        means_df.filter("n_pixels > 0"), [(7, month(2020, 1), "AAA", 2, 2.5, 1.0, 4.0)]
    )


def test_anomalies_use_calendar_month_baseline_and_rolling_mean_skips_gaps(run):
    rows = tsm({(2019, 1): 2, (2019, 2): 8, (2020, 1): 4, (2021, 1): 6})
    expected = [
        (7, month(2019, 1), 2.0, 4.0, -2.0, -1.0, 2.0),
        (7, month(2019, 2), 8.0, 8.0, 0.0, None, 5.0),
        (7, month(2020, 1), 4.0, 4.0, 0.0, 0.0, 6.0),
        (7, month(2021, 1), 6.0, 4.0, 2.0, 1.0, 6.0),
    ]
    assert_rows_equal(run(exposure.zonal_seasonal_anomalies, tsm_pixels=rows), expected)


def test_median_slope_averages_middle_two_for_even_count(run):
    # The slopes per year are 2, 3 and 3.5 in January, and -1 in July.
    rows = tsm(
        {
            (2017, 1): 1,
            (2018, 1): 3,
            (2020, 1): 10,
            (2018, 7): 5,
            (2019, 7): 4,
            (2019, 9): 99,
        }
    )
    assert_rows_equal(
        run(exposure.zonal_robust_trend, tsm_pixels=rows), [(7, 4, 2, 0.5, 2.5)]
    )


def test_exceedance_spell_spans_year_boundary_and_ends_at_gap_or_threshold(run):
    consecutive = {(2019, 11): 6, (2019, 12): 9, (2020, 1): 9, (2020, 2): 8}
    interrupted = {
        (2019, 10): 5,
        (2020, 4): 7,
        (2020, 5): 7,
        (2020, 6): 5,
        (2020, 7): 7,
    }
    expected = [(7, month(2019, 11), month(2020, 2), 4, 8.0, 9.0, month(2019, 12))]
    assert_rows_equal(
        run(exposure.exceedance_spells, tsm_pixels=tsm(consecutive | interrupted)),
        expected,
    )


def test_tsm_nitrate_correlation_detects_one_month_lag(run):
    tables = {
        "nutrient_pixels": make_nitrate_bands(
            {(2019, 11): 1, (2019, 12): 3, (2020, 1): 2, (2020, 2): 1}
        ),
        "tsm_pixels": tsm({(2019, 12): 2, (2020, 1): 6, (2020, 2): 4}),
    }
    expected = [(7, 0, 3, -0.5), (7, 1, 3, 1.0), (7, 2, 2, None), (7, 3, 1, None)]
    assert_rows_equal(run(exposure.tsm_nitrate_correlation, **tables), expected)


def test_scatter_points_include_least_squares_fit(run):
    points_df = run(
        exposure.zonal_scatter_points,
        tsm_pixels=tsm({(2020, 1): 1, (2020, 2): 5, (2020, 3): 3}),
    )
    expected = [
        (month(2020, 1), 1.0, 2.0),
        (month(2020, 2), 5.0, 3.0),
        (month(2020, 3), 3.0, 4.0),
    ]
    assert_rows_equal(points_df.select("month_start", "value", "fitted"), expected)


def test_document_refresh_deletes_on_404_retains_on_500_and_is_idempotent(
    spark, tmp_path, output
):
    old_time = datetime(2023, 6, 1, tzinfo=UTC)
    new_time = datetime(2024, 3, 1, tzinfo=UTC)
    first_crawl = [
        (index, f"{name}.geojson", old_time, 200, b"v1")
        for index, name in enumerate("abcd")
    ]
    responses = dict(
        zip(
            "abcdef",
            [
                (404, None),
                (500, None),
                (200, b"v22"),
                (200, b"v1"),
                (200, None),
                (410, None),
            ],
        )
    )
    second_crawl = [
        (10 + index, f"{name}.geojson", new_time, *responses[name])
        for index, name in enumerate(responses)
    ]
    changes_df = registry.area_document_refresh(
        spark,
        write_tables(tmp_path, web_responses=first_crawl + second_crawl * 2),
        output,
    )
    stored_documents = [
        ("b.geojson", 1, 2),
        ("c.geojson", 12, 3),
        ("d.geojson", 13, 2),
        ("e.geojson", 14, 0),
    ]
    change_types = ["unchanged", "changed", "unchanged", "added"]
    expected = [
        (url, change_type, *rest)
        for (url, *rest), change_type in zip(stored_documents, change_types)
    ]
    assert_rows_equal(changes_df, [("a.geojson", "removed", None, None), *expected])
    for crawl in (second_crawl, first_crawl):
        replay_df = refresh_documents(
            create_df(spark, "web_responses", crawl), f"{output}/documents"
        )
        assert_rows_equal(
            replay_df, [(url, "unchanged", *rest) for url, *rest in stored_documents]
        )


SQUARE = box(0, 0, 1, 1)
HOLED = multipolygon(
    box(5, 5, 6, 6), polygon(rectangle_ring(0, 0, 4, 4), rectangle_ring(1, 1, 2, 2))
)
BEDS = [
    dict(zip(("fid", "iso3", "gis_area_k", "geometry"), row))
    for row in [
        (1, "AAA", 0.0, SQUARE),
        (2, "AAA", 2.5, HOLED),
        (3, "AAA", 2.5, box(7, 7, 8, 8)),
        (4, "AAA", 9.0, polygon(rectangle_ring(0, 0, 1, 1)[::-1])),
        (5, "AAA", math.nan, box(9, 9, 10, 10)),
        (6, "AAA", None, None),
        (7, "aaa", 2.5, EMPTY),
        (8, None, 2.5, SQUARE),
    ]
]


def test_dedup_by_area_keeps_first_record_regardless_of_geometry(run):
    deduplicated_df = run(seagrass.seagrass_dedup_by_area, seagrass=BEDS).drop(
        "species", "surveyed_on"
    )
    assert_rows_equal(
        deduplicated_df,
        [
            (2, "AAA", 2.5, 2, 1),
            (1, "AAA", 0.0, 1, 2),
            (4, "AAA", 9.0, 1, 3),
            (7, "aaa", 2.5, 1, 1),
        ],
    )


def test_dedup_audit_counts_dropped_geometries_and_remaining_duplicates(run):
    assert_rows_equal(
        run(seagrass.seagrass_dedup_audit, seagrass=BEDS),
        [("AAA", 6, 3, 4, 2, 1), ("aaa", 1, 1, 0, 0, 0)],
    )


def test_stage_counts_exclude_holes_and_include_countries_without_beds(run):
    counts_df = run(
        seagrass.seagrass_stage_counts,
        seagrass=BEDS,
        study_lists=[("panel", "AAA"), ("panel", "ZZZ")],
    )
    assert_rows_equal(counts_df, [("AAA", 6, 2, 3, 4, 20), ("ZZZ", 0, 0, 0, 0, 0)])


def test_vertex_census_orders_files_by_code_point_and_flags_over_1000_coordinates(run):
    def make_parabola_polygon(n_vertices):
        return polygon([(x, x * x) for x in range(n_vertices)])

    rows = [
        (1, "a", HOLED),
        (2, "B", make_parabola_polygon(999)),
        (3, "a", None),
        (4, "B", make_parabola_polygon(1000)),
    ]
    zones = [dict(zip(("zone_id", "source_file", "geometry"), row)) for row in rows]
    expected = [
        (2, "B", 0, 0, 1, 0, 1000, False),
        (4, "B", 1, 1, 1, 0, 1001, True),
        (1, "a", 2, 0, 2, 1, 10, False),
        (3, "a", 3, 1, 0, 0, 0, False),
    ]
    assert_rows_equal(run(seagrass.zone_vertex_census, seagrass_zones=zones), expected)
