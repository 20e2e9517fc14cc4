"""Tests for the geometry functions, using shapes whose results can be computed by hand."""

import math
import zipfile
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.frames import create_df, create_layer_df
from tests.support.shapes import (
    BOW_TIE,
    EMPTY,
    random_polygon,
    box,
    multipolygon,
    polygon,
    rectangle_ring,
    parse_rings,
)
from tests.support.thinning import assert_valid_simplification
from tideline.functions import geometry as geo
from tideline.functions import jvm
from tideline.operators import layers

SQUARE = box(0, 0, 4, 4)


def test_jar_is_built_from_current_sources():
    assert (
        zipfile.ZipFile(jvm.JAR_PATH).read(jvm.DIGEST_ENTRY).decode()
        == jvm.sources_digest()
    )


def test_spatial_predicates_and_overlays_against_square(spark):
    cases = {
        "overlap": (box(2, 2, 6, 6), True, True, 4.0, 0.0),
        "shared edge": (box(4, 0, 8, 4), True, True, 0.0, 0.0),
        "shared corner": (box(4, 4, 5, 5), True, False, 0.0, 0.0),
        "apart": (box(7, 8, 10, 10), False, False, 0.0, 5.0),
        "contained": (box(1, 1, 2, 2), True, True, 1.0, 0.0),
        "slanted edge": (polygon([(0, 0), (6, 0), (0, 6)]), True, True, 14.0, 0.0),
        "only the boxes overlap": (
            polygon([(3, 6), (6, 3), (6, 6)]),
            False,
            False,
            0.0,
            math.sqrt(0.5),
        ),
        "inside a hole": (
            polygon(rectangle_ring(-2, -2, 6, 6), rectangle_ring(-1, -1, 5, 5)),
            False,
            False,
            0.0,
            1.0,
        ),
        "empty": (EMPTY, False, False, 0.0, None),
        "null": (None, None, None, None, None),
    }
    pairs_df = create_df(
        spark,
        "name string, a binary, b binary",
        [(name, SQUARE, case[0]) for name, case in cases.items()],
    )
    metric_cols = [
        function("a", "b")
        for function in (geo.within, geo.share_edge, geo.shared_area, geo.distance)
    ]
    result_df = pairs_df.select(
        "name", *metric_cols, geo.area(geo.difference("a", "b"))
    )
    assert_rows_equal(
        result_df,
        [(name, *case[1:], 16 - (case[3] or 0.0)) for name, case in cases.items()],
    )


def test_repair(spark):
    cases = {
        "bow tie": (BOW_TIE, "invalid", 2, 2.0),
        "overlapping polygons": (
            multipolygon(SQUARE, box(2, 2, 6, 6)),
            "invalid",
            1,
            28.0,
        ),
        "one polygon twice": (multipolygon(SQUARE, SQUARE), "invalid", 1, 16.0),
        "hole across the edge": (
            polygon(rectangle_ring(0, 0, 4, 4), rectangle_ring(3, 1, 5, 2)),
            "invalid",
            1,
            15.0,
        ),
        "hole outside": (
            polygon(rectangle_ring(0, 0, 4, 4), rectangle_ring(5, 5, 6, 6)),
            "invalid",
            1,
            16.0,
        ),
        "overlapping holes": (
            polygon(
                rectangle_ring(0, 0, 5, 5),
                rectangle_ring(1, 1, 3, 3),
                rectangle_ring(2, 2, 4, 4),
            ),
            "invalid",
            1,
            18.0,
        ),
        "spike": (
            polygon([(0, 0), (4, 0), (9, -3), (4, 0), (4, 4), (0, 4)]),
            "invalid",
            1,
            16.0,
        ),
        "ring walked twice": (
            polygon(rectangle_ring(0, 0, 4, 4) * 2),
            "invalid",
            1,
            16.0,
        ),
        "collapsed": (polygon([(0, 0), (1, 1), (2, 2)]), "invalid", 0, 0.0),
        "not a number": (
            polygon([(0, 0), (4, 0), (math.nan, 1), (4, 4), (0, 4)]),
            "invalid",
            1,
            16.0,
        ),
        "valid": (SQUARE, "valid", 1, 16.0),
        "empty": (EMPTY, "empty", 0, 0.0),
        "null": (None, "null", None, None),
    }
    repaired_df = layers.repair_geometries(
        create_df(
            spark,
            "name string, geometry binary",
            [(name, case[0]) for name, case in cases.items()],
        )
    )
    is_idempotent = geo.repair("geometry").eqNullSafe(F.col("geometry"))
    result_df = repaired_df.select(
        "name",
        "state",
        geo.shape_stats("geometry").n_polygons,
        geo.area("geometry"),
        is_idempotent,
    )
    assert_rows_equal(
        result_df, [(name, *case[1:], True) for name, case in cases.items()]
    )


def test_shape_stats_counts_closing_points_and_distinguishes_holes(spark):
    shape = multipolygon(
        polygon(rectangle_ring(0, 0, 4, 4), rectangle_ring(1, 1, 2, 2)),
        polygon(),
        box(5, -1, 6, 1),
    )
    stats = (
        create_layer_df(spark, [shape]).select(geo.shape_stats("geometry")).first()[0]
    )
    assert stats == (2, 1, 10, 15, (0, -1, 6, 4))


def test_spherical_area_is_exact_for_globe_and_polar_cell(spark):
    radius = 6371.0088
    cell_area = radius**2 * math.radians(1) * (1 - math.sin(math.radians(89)))
    areas_df = create_layer_df(
        spark, [box(-180, -90, 180, 90), box(10, 89, 11, 90)]
    ).select("fid", geo.area_km2("geometry"))
    assert_rows_equal(areas_df, [(0, 4 * math.pi * radius**2), (1, cell_area)])


def test_fingerprint_ignores_vertex_order_and_signed_zero(spark):
    shapes = [
        SQUARE,
        multipolygon(polygon([(4, 4), (4, -0.0), (-0.0, 0), (0, 4)])),
        box(0, 0, 4, 5),
        EMPTY,
    ]
    fingerprints = dict(
        collect_rows(
            create_layer_df(spark, shapes).select(
                "fid", geo.vertex_fingerprint("geometry")
            )
        )
    )
    assert (
        fingerprints[0] == fingerprints[1] != fingerprints[2]
        and fingerprints[3] is None
    )


def test_nest_rings_restores_polygon_inside_hole(spark):
    outer_polygon = polygon(rectangle_ring(0, 0, 9, 9), rectangle_ring(1, 1, 8, 8))
    inner_polygon = polygon(rectangle_ring(2, 2, 7, 7), rectangle_ring(3, 3, 4, 4))
    nested = geo.nest_rings(geo.flatten_rings("geometry"))
    assert_rows_equal(
        create_layer_df(spark, [multipolygon(outer_polygon, inner_polygon)]).select(
            geo.state(nested), geo.area(nested)
        ),
        [("valid", 56.0)],
    )


@pytest.mark.parametrize("tolerance", [0.02, 0.3, 10])
def test_simplify_keeps_rings_valid_and_within_tolerance(spark, plane, tolerance):
    rng = Random(1)
    shapes = [
        multipolygon(
            polygon(
                parse_rings(random_polygon(rng, 0, 0, 1, 80))[0][0][:-1],
                rectangle_ring(-0.3, -0.3, 0.3, 0.3),
            ),
            random_polygon(rng, 1.2, 0, 0.15, 20),
        )
        for _ in range(40)
    ]
    for fid, wkb in collect_rows(
        create_layer_df(spark, shapes).select(
            "fid", geo.simplify("geometry", tolerance)
        )
    ):
        assert_valid_simplification(plane.read(shapes[fid]), plane.read(wkb), tolerance)


def test_simplify_applies_only_above_max_coords_and_reduces_small_rings_to_triangles(
    spark,
):
    rng = Random(2)
    shapes = [
        multipolygon(*[random_polygon(rng, i, 0, 0.1) for i in range(count)])
        for count in (5, 20, 24)
    ] + [EMPTY, None]
    result_df = layers.simplify(
        create_layer_df(spark, shapes), 1, max_coords=100
    ).select("fid", "coords_before", "simplified", "coords_after")
    assert_rows_equal(
        result_df,
        [
            (0, 50, False, 50),
            (1, 200, True, 80),
            (2, 240, True, 96),
            (3, 0, False, 0),
            (4, 0, False, 0),
        ],
    )


def test_subdivide_limits_coords_and_preserves_area(spark, plane):
    shape = random_polygon(Random(3), 0, 0, 1, 3000)
    pieces = [
        plane.read(wkb)
        for (wkb,) in collect_rows(
            create_layer_df(spark, [shape]).select(
                F.explode(geo.subdivide("geometry", 500))
            )
        )
    ]
    assert all(piece.valid and piece.n_coords <= 500 for piece in pieces)
    assert sum(piece.area for piece in pieces) == pytest.approx(plane.read(shape).area)


def test_parses_geojson_geometries(spark):
    cases = {
        '{"coordinates": [1, 2, 30], "type": "Point"}': "POINT (1 2)",
        '{"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1]]]}': "POLYGON ((0 0, 1 0, 1 1, 0 0))",
        '{"type": "MultiPolygon", "coordinates": []}': "MULTIPOLYGON EMPTY",
        '{"type": "GeometryCollection", "geometries": [{"type": "MultiPoint", "coordinates": [[1, 2]]}]}': (
            "GEOMETRYCOLLECTION (MULTIPOINT ((1 2)))"
        ),
        '{"type": "Polygon", "coordinates": [[0, 0], [1, 0]]}': None,
        '{"type": "Circle"}': None,
        "[": None,
    }
    geojson_df = create_df(spark, "text string", [(text,) for text in cases])
    assert_rows_equal(
        geojson_df.select("text", geo.to_wkt(geo.from_geojson("text"))), cases.items()
    )
