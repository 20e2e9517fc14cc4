"""Test exposure queries that have no SQL reference against brute-force results and held-out months."""

import math
from collections import defaultdict
from datetime import date
from itertools import product
from statistics import linear_regression

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.dataset import group_by, mean
from tideline.queries import exposure


@pytest.fixture(scope="module")
def series(data):
    rows = collect_rows(
        data.select("SELECT zone_id, month_start, mean_tsm FROM zone_tsm")
    )
    return {
        zone_id: dict(row[1:] for row in group)
        for zone_id, group in group_by(rows, lambda row: row[0]).items()
    }


@pytest.fixture(scope="module")
def weighted(data, plane):
    """Return a function that computes area-weighted zonal statistics for a shape.

    Its result maps (variable, month) to (pixel count, intersection area, weighted mean).
    """
    rows = collect_rows(
        data.select(
            "SELECT grid_id, px, py, variable, month_start, value FROM pixel_values"
        )
    )
    by_pixel = group_by(rows, lambda row: row[:3])

    def get_index_range(low, high, origin, step, count):
        first, last = sorted(
            math.floor((bound - origin) / step) for bound in (low, high)
        )
        return range(max(first, 0), min(last + 1, count))

    def compute_weighted_stats(shape):
        terms_by_key = defaultdict(list)
        for grid in data["grids"] if shape.area else ():
            px_range, py_range = get_index_range(
                *shape.box[::2], grid.x0, grid.dx, grid.width
            ), get_index_range(*shape.box[1::2], grid.y0, grid.dy, grid.height)
            for px, py in (
                pixel
                for pixel in product(px_range, py_range)
                if (grid.grid_id, *pixel) in by_pixel
            ):
                x = grid.x0 + px * grid.dx
                y = grid.y0 + py * grid.dy
                if weight := (
                    shape & plane.rectangle(x, y, x + grid.dx, y + grid.dy)
                ).area:
                    for *_, variable, month, value in by_pixel[grid.grid_id, px, py]:
                        terms_by_key[variable, month].append((weight, weight * value))
        totals = {
            key: (len(terms), *map(sum, zip(*terms)))
            for key, terms in terms_by_key.items()
        }
        return {
            key: (n, area, total / area) for key, (n, area, total) in totals.items()
        }

    return compute_weighted_stats


def slope(values):
    months = [month.year * 12 + month.month for month in values]
    return (
        linear_regression(months, list(values.values())).slope
        if len(values) > 1
        else None
    )


def test_zonal_weighted_nutrients(spark, data_dir, data, weighted):
    expected = [
        (zone.zone_id, *key, *stats)
        for zone in data["seagrass_zones"]
        for key, stats in weighted(zone.shape).items()
        if key[0] != "tsm"
    ]
    assert_rows_equal(exposure.zonal_weighted_nutrients(spark, data_dir), expected)


def test_bed_tsm_exposure(spark, data_dir, data, weighted):
    expected = []
    for bed in data["seagrass"]:
        values = {
            month: stats[2]
            for (variable, month), stats in weighted(bed.shape).items()
            if variable == "tsm"
        }
        expected.append(
            (bed.fid, bed.iso3, len(values), mean(values.values()), slope(values))
        )
    assert_rows_equal(exposure.bed_tsm_exposure(spark, data_dir), expected)


def test_pollution_exposure_writes_series_trends_and_zones_without_pixels(
    spark, data_dir, data, output
):
    exposure.pollution_exposure(spark, data_dir, output)
    values = collect_rows(
        data.select(
            "SELECT zone_id, month_start, variable, value FROM zone_values WHERE variable IN ('tsm', 'no3')"
        )
    )
    assert_rows_equal(spark.read.parquet(f"{output}/monthly_series"), values)
    assert_rows_equal(
        spark.read.parquet(f"{output}/trends").select("zone_id", "variable"),
        {(row[0], row[2]) for row in values},
    )
    zones_without_pixels = {(zone.zone_id,) for zone in data["seagrass_zones"]} - {
        row[:1] for row in values
    }
    assert_rows_equal(
        spark.read.parquet(f"{output}/zones_without_pixels").select("zone_id"),
        zones_without_pixels,
    )


def test_unprotected_rising_zones(spark, data_dir, data, series):
    masks = [data.union(data[name]) for name in ("mpa", "ebsa")]
    at_risk = []
    for zone in data["seagrass_zones"]:
        if round(tsm_slope := slope(series.get(zone.zone_id, {})) or 0, 9) > 0:
            coverage = [(zone.shape & mask).area / zone.shape.area for mask in masks]
            at_risk += (
                [(zone.zone_id, zone.iso3, tsm_slope, *coverage)]
                if round(coverage[0], 9) < 0.5
                else []
            )
    country_groups = group_by(
        sorted(at_risk, key=lambda row: -round(row[2], 9)), lambda row: row[1]
    ).values()
    expected = [
        (*row, priority)
        for rows in country_groups
        for priority, row in enumerate(rows, start=1)
    ]
    assert_rows_equal(exposure.unprotected_rising_zones(spark, data_dir), expected)


def best_clustering_cost(points, k, restarts=200):
    rng, costs = np.random.default_rng(1), []
    for _ in range(restarts):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(25):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_distances.argmin(axis=1) == cluster].mean(axis=0)
                    for cluster in set(sq_distances.argmin(axis=1))
                ]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_zone_season_clusters_are_near_optimal_and_deterministic(
    spark, data_dir, series
):
    profiles = {}
    for zone_id, values in sorted(series.items()):
        climatology = [
            mean(
                value for month, value in values.items() if month.month == month_number
            )
            for month_number in range(1, 13)
        ]
        if None not in climatology and mean(climatology) > 0:
            profiles[zone_id] = np.array(climatology) / mean(climatology)
    rows = sorted(collect_rows(exposure.zone_season_clusters(spark, data_dir)))
    assert [row[:2] for row in rows] == [
        (zone_id, profile.argmax() + 1) for zone_id, profile in profiles.items()
    ]
    points = np.array(list(profiles.values()))
    clusters = np.array([row[2] for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        points - [points[clusters == cluster].mean(axis=0) for cluster in clusters],
        axis=1,
    )
    assert [row[3] for row in rows] == pytest.approx(distances)
    assert distances @ distances <= 1.05 * best_clustering_cost(points, 4)
    assert_rows_equal(exposure.zone_season_clusters(spark, data_dir), rows)


def test_zonal_tsm_forecast_beats_the_baseline_on_the_held_out_year(
    spark, data_dir, series
):
    expected = []
    for zone_id, values in series.items():
        training = {
            month: value
            for month, value in values.items()
            if 2012 <= month.year <= 2020
        }
        for target in [
            date(2021, month_number, 1)
            for month_number in range(1, 13)
            if len(training) >= 36
        ]:
            same_month_values = [
                value
                for month, value in training.items()
                if month.month == target.month
            ]
            expected.append(
                (
                    zone_id,
                    target,
                    len(training),
                    values.get(target),
                    mean(same_month_values or training.values()),
                )
            )
    rows = collect_rows(exposure.zonal_tsm_forecast(spark, data_dir))
    assert_rows_equal([row[:5] for row in rows], expected)
    assert all(math.isfinite(row[5]) for row in rows)
    errors = [
        (abs(baseline - actual), abs(forecast - actual))
        for *_, actual, baseline, forecast in rows
        if actual is not None
    ]
    baseline_error, forecast_error = map(mean, zip(*errors))
    assert forecast_error < 0.9 * baseline_error
