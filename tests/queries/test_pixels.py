"""Test pixel queries that have no SQL reference against brute-force results and held-out months."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import rasters
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.dataset import group_by, mean
from tideline.queries import pixels


@pytest.fixture(scope="module")
def readings(data):
    return collect_rows(
        data.select("SELECT grid_id, month_start, px, py, tsm FROM tsm_readings")
    )


def test_turbidity_plumes(spark, data_dir, data):
    cells = data.select("""
        SELECT month_start, floor(32 * (x0 + (px + 0.5) * dx))::INT, floor(32 * (y0 + (py + 0.5) * dy))::INT, max(tsm)
        FROM tsm_readings JOIN grids USING (grid_id) GROUP BY ALL HAVING max(tsm) > 10
    """)
    assert_rows_equal(
        pixels.turbidity_plumes(spark, data_dir), rasters.patches(collect_rows(cells))
    )


def test_cloud_gap_fill(spark, data_dir, readings):
    assert_rows_equal(
        pixels.cloud_gap_fill(spark, data_dir), rasters.fill_raster_gaps(readings, 5)
    )


def test_tsm_quantiles_are_within_rank_error_bound(spark, data_dir, readings):
    groups = group_by(readings, lambda row: (row[0], row[1].year))
    rows = collect_rows(pixels.tsm_quantiles_approx(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for grid_id, year, n, *estimates in rows:
        values = sorted(row[-1] for row in groups[grid_id, year])
        assert estimates == sorted(estimates) and set(estimates) <= set(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(values, estimate) <= (quantile + 0.005) * n + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * n - 1


def test_turbid_extent_estimates_are_within_tolerance(spark, data_dir, readings):
    by_year = group_by(
        [row for row in readings if row[-1] > 10], lambda row: row[1].year
    )
    rows = sorted(collect_rows(pixels.turbid_extent_approx(spark, data_dir)))
    cumulative_pixels = set()
    assert [row[:2] for row in rows] == sorted(
        (year, len(group)) for year, group in by_year.items()
    )
    for year, _, *estimates in rows:
        turbid_pixels = {(grid_id, px, py) for grid_id, _, px, py, _ in by_year[year]}
        cumulative_pixels |= turbid_pixels
        assert estimates == pytest.approx(
            [len(turbid_pixels), len(cumulative_pixels)], rel=0.02, abs=2
        )


def test_oxygen_model_beats_mean_baseline_on_held_out_months(spark, data_dir, data):
    examples = collect_rows(data.select("""
            SELECT grid_id, px, py, month_start, max(value) FILTER (variable = 'o2')
            FROM nutrient_means JOIN grids USING (grid_id) GROUP BY ALL HAVING count(value) = 3
        """))
    splits = group_by(
        examples, lambda row: "test" if row[3].year >= 2020 else "training"
    )
    rows = collect_rows(pixels.oxygen_response_model(spark, data_dir))
    assert_rows_equal([row[:5] for row in rows], splits["test"])
    assert all(
        shortfall == pytest.approx(predicted - o2)
        for *_, o2, predicted, shortfall in rows
    )
    training_mean = mean(row[4] for row in splits["training"])
    assert (
        math.hypot(*[row[6] for row in rows])
        <= math.hypot(*[row[4] - training_mean for row in rows]) / 4
    )
