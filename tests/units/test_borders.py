"""Tests for the line and point output of ``clip``, checked against exact rational arithmetic and hand-computed cases."""

import math
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.borders import find_contacts
from tests.support.compare import assert_rows_equal
from tests.support.frames import create_layer_df
from tests.support.shapes import (
    BOW_TIE,
    EMPTY,
    box,
    multipolygon,
    polygon,
    rectangle_ring,
)
from tideline.functions import geometry as geo
from tideline.operators import layers
from tideline.operators.cells import CellGrid


def random_triangle(rng, x, y):
    """Return a random triangle on a small lattice, so edges often coincide, with slopes that cause rounding when cut."""
    while True:
        a, b, c = [(x + 3 * rng.randrange(4), y + rng.randrange(3)) for _ in range(3)]
        if (b[0] - a[0]) * (c[1] - a[1]) != (b[1] - a[1]) * (c[0] - a[0]):
            return polygon([a, b, c])


def brute_force_contacts(zone, sites):
    segments, points = find_contacts(zone, sites)
    return float(sum(math.dist(*segment) for segment in segments)), len(points)


@pytest.mark.parametrize("cells", ["coarse", "fine", "quartered"])
def test_borders_and_touch_points_are_exact_for_any_grid(spark, cells):
    rng = Random(7)
    origins = [(x, y) for x in range(-110, 110, 11) for y in range(-40, 40, 4)]
    cases = [
        [random_triangle(rng, *origin) for _ in range(rng.randint(2, 5))]
        for origin in origins
    ]
    zones_df = create_layer_df(spark, [zone for zone, *_ in cases])
    sites_df = create_layer_df(
        spark, [site for _, *sites in cases for site in sites * 2]
    )
    grid = {"coarse": CellGrid(64), "fine": CellGrid(0.5)}.get(cells) or CellGrid.fit(
        sites_df, size=64, max_coords=1
    )
    expected = [
        (fid, *contacts)
        for fid, (zone, *sites) in enumerate(cases)
        if any(contacts := brute_force_contacts(zone, sites))
    ]
    assert (
        sum(length > 0 for _, length, _ in expected) > 20
        and sum(count for *_, count in expected) > 50
    )
    clipped_df = layers.clip(zones_df, "fid", sites_df, grid=grid).filter(
        "dimension < 2"
    )
    assert_rows_equal(
        clipped_df.groupBy("fid").agg(F.sum("length"), F.sum("n_points")), expected
    )


def test_clip_handles_holes_corners_and_covering_sites(spark, plane):
    cases = [
        (BOW_TIE, [polygon([(1, 1), (1.5, 3), (0.5, 3)])], {0: "POINT (1 1)"}),
        (
            polygon(rectangle_ring(10, 0, 14, 4), rectangle_ring(11, 1, 13, 3)),
            [box(11, 1, 12, 2)],
            {1: "LINESTRING (11 2, 11 1, 12 1)"},
        ),
        (
            box(20, 0, 22, 4),
            [
                box(22, 0, 23, 4),
                box(21, 1, 24, 2),
                box(19, 4, 20, 5),
                box(22, 4, 23, 5),
            ],
            {
                0: "POINT (20 4)",
                1: "MULTILINESTRING ((22 0, 22 1), (22 2, 22 4))",
                2: "POLYGON ((21 1, 22 1, 22 2, 21 2, 21 1))",
            },
        ),
        (
            box(30, 0, 31, 1),
            [box(31, 0, 32, 1), box(29, -1, 33, 2)],
            {2: "POLYGON ((30 0, 31 0, 31 1, 30 1, 30 0))"},
        ),
        (
            multipolygon(box(40, 0, 41, 1), box(41, 1, 42, 2)),
            [box(41, 0, 42, 1)],
            {1: "LINESTRING (41 0, 41 1, 42 1)"},
        ),
        (box(50, 0, 51, 1), [box(math.nextafter(51, 99), 0, 52, 1), None, EMPTY], {}),
        (None, [], {}),
    ]
    zones_df = create_layer_df(spark, [case[0] for case in cases])
    sites_df = create_layer_df(spark, [site for case in cases for site in case[1]])
    clipped_df = (
        layers.clip(zones_df, "fid", sites_df)
        .groupBy("fid", "dimension")
        .agg(F.collect_list(geo.to_wkt("geometry")))
    )
    actual = {
        (fid, dimension): plane.union(map(plane.text, wkts))
        for fid, dimension, wkts in clipped_df.collect()
    }
    expected = {
        (fid, dimension): wkt
        for fid, case in enumerate(cases)
        for dimension, wkt in case[2].items()
    }
    assert actual.keys() == expected.keys()
    assert all(
        actual[key].java.equalsTopo(plane.text(wkt).java)
        for key, wkt in expected.items()
    )
