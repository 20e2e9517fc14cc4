"""Grid-based joins and overlays match brute-force results for every grid configuration."""

import math
from itertools import combinations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.dataset import group_by
from tests.support.frames import create_df, create_layer_df
from tests.support.graphs import connected_component_labels
from tests.support.shapes import (
    BOW_TIE,
    EMPTY,
    random_polygon,
    box,
    multipolygon,
    polygon,
    rectangle_ring,
)
from tests.support.stages import shuffles
from tideline.functions import geometry as geo
from tideline.operators import cells, layers, overlay
from tideline.operators.cells import CellGrid, get_base_cell_position
from tideline.operators.proximity import cluster_by_distance, nearest
from tideline.operators.sampling import sample_points
from tideline.operators.spatial_join import (
    join_within_distance,
    join_points_in_polygons,
    compute_intersection_areas,
)
from tideline.plans import coverage, upkeep

EDGE_CASE_SHAPES = [
    None,
    EMPTY,
    BOW_TIE,
    box(-1, -1, 0, 0),
    box(-1, -1, 0, 0),
    box(0, -1, 1, 0),
    box(-2, -2, -1, -1),
    polygon(rectangle_ring(-3, -3, 3, 3), rectangle_ring(-2.5, -2.5, 2.5, 2.5)),
    multipolygon(box(-180, 0, -179.5, 1), box(179.5, 0, 180, 1)),
]


@pytest.fixture(scope="module")
def shapes():
    rng = Random(5)
    return EDGE_CASE_SHAPES + [
        random_polygon(
            rng, rng.gauss(0, 1), rng.gauss(0, 1), rng.choice([0.02, 0.1, 0.6])
        )
        for _ in range(60)
    ]


@pytest.fixture(scope="module")
def repaired(plane, shapes):
    return {
        fid: shape
        for fid, wkb in enumerate(shapes)
        if (shape := plane.read(wkb).repaired).area
    }


@pytest.fixture(scope="module", params=["coarse", "fine", "quartered", "piled"])
def grid(request, spark, shapes):
    if request.param == "quartered":
        fitted_grid = CellGrid.fit(create_layer_df(spark, shapes), size=4, max_coords=1)
        assert fitted_grid.quartered
        return fitted_grid
    if request.param == "piled":
        occupied_cells = sorted(
            {
                row.cell
                for row in CellGrid().cut(create_layer_df(spark, shapes)).collect()
            }
        )
        return CellGrid(piles={2: occupied_cells[0::3], 8: occupied_cells[1::3]})
    return CellGrid(8 if request.param == "coarse" else 0.25)


def make_join_inputs(spark, shapes, grid):
    pieces_df = grid.cut(create_layer_df(spark, shapes))
    return pieces_df, pieces_df.withColumnRenamed("fid", "other_fid")


@pytest.mark.parametrize("distance", [0, 0.3])
def test_distance_join_matches_brute_force(spark, shapes, repaired, grid, distance):
    expected = [
        (a, b)
        for a, b in product(repaired, repeat=2)
        if repaired[a].distance(repaired[b]) <= distance
    ]
    assert_rows_equal(
        join_within_distance(
            *make_join_inputs(spark, shapes, grid), grid, distance=distance
        )
        .select("fid", "other_fid")
        .distinct(),
        expected,
    )


def test_intersection_areas_match_brute_force(spark, shapes, repaired, grid):
    intersecting_pairs = [
        (a, b) for a, b in product(repaired, repeat=2) if repaired[a].meets(repaired[b])
    ]
    expected = [
        (a, b, area)
        for a, b in intersecting_pairs
        if (area := (repaired[a] & repaired[b]).area)
    ]
    assert_rows_equal(
        compute_intersection_areas(
            *make_join_inputs(spark, shapes, grid), grid, ["fid", "other_fid"]
        ),
        expected,
    )


def test_point_in_polygon_join_handles_polygon_and_cell_boundaries(
    spark, shapes, repaired, grid
):
    points = [(x / 2, y / 2) for x, y in product(range(-7, 8), repeat=2)]
    expected = [
        (*point, fid)
        for point in points
        for fid, shape in repaired.items()
        if shape.holds(*point)
    ]
    assert_rows_equal(
        join_points_in_polygons(
            create_df(spark, "x double, y double", points),
            grid.cut(create_layer_df(spark, shapes)),
            grid,
        ).distinct(),
        expected,
    )


def test_dissolved_pieces_assemble_without_seams(
    spark, plane, shapes, repaired, grid, monkeypatch
):
    expected_union = plane.union(repaired.values())
    pieces_df = overlay.dissolve(
        grid.cut(
            create_layer_df(spark, shapes).withColumn("key", F.lit(None).cast("string"))
        ),
        "key",
    )
    assert_rows_equal(
        overlay.assemble_features(pieces_df, ["key"]).select(
            geo.area("geometry"), geo.shape_stats("geometry").n_polygons
        ),
        [(expected_union.area, len(expected_union.polygons))],
    )
    monkeypatch.setattr(overlay, "MAX_PART_BYTES", 1)
    parts_df = overlay.assemble_features(pieces_df, ["key"]).agg(
        F.sort_array(F.collect_list("part_no")), F.sum(geo.area("geometry"))
    )
    assert_rows_equal(parts_df, [(list(range(pieces_df.count())), expected_union.area)])


@pytest.mark.parametrize("max_task_bytes", [10**6, 5000])
def test_dissolve_by_key_in_single_task_or_per_cell(
    spark, plane, shapes, repaired, max_task_bytes
):
    dissolved_df = layers.dissolve(
        create_layer_df(spark, shapes).withColumn(
            "key", F.when(F.col("fid") < 5, "few")
        ),
        ["key"],
        max_task_bytes,
    )
    fids_by_key = group_by(repaired, lambda fid: "few" if fid < 5 else None)
    expected = [
        (key, plane.union(map(repaired.get, fids)).area)
        for key, fids in fids_by_key.items()
    ]
    assert_rows_equal(layers.feature_areas(dissolved_df, ["key"]), expected)


def test_cut_preserves_area_and_validity_with_jagged_shapes_and_vertices_on_cell_borders(
    spark,
):
    rng = Random(4)

    def make_random_ring(step):
        return [
            (rng.randrange(-20, 20) * step, rng.randrange(-20, 20) * step)
            for _ in range(rng.randrange(3, 12))
        ]

    shapes = [
        polygon(make_random_ring(step), make_random_ring(step))
        for step in (1 / 8, 0.1037)
        for _ in range(300)
    ]
    shapes += [
        random_polygon(rng, rng.random(), rng.random(), 2, 200) for _ in range(50)
    ]
    repaired_df = layers.repair_and_filter_polygons(create_layer_df(spark, shapes))
    piece_stats_df = (
        CellGrid()
        .cut(repaired_df)
        .groupBy("fid")
        .agg(F.sum("area"), F.min(geo.state("geometry")))
    )
    assert_rows_equal(piece_stats_df, repaired_df.select("fid", "area", F.lit("valid")))


def test_cell_ids_encode_base_cell_and_grid_round_trips(spark, shapes, grid):
    expected_position = [F.floor(F.col(f"box.{axis}min") / grid.size) for axis in "xy"]
    assert all(
        row[:2] == row[2:]
        for row in collect_rows(
            grid.cut(create_layer_df(spark, shapes)).select(
                *get_base_cell_position(F.col("cell")), *expected_position
            )
        )
    )
    assert CellGrid.from_table(grid.to_table(spark)) == grid


def test_fit_subdivides_dense_cluster_of_small_shapes(spark):
    dense_df = create_layer_df(
        spark,
        [
            box(x / 1e4, y / 1e4, (x + 0.5) / 1e4, (y + 0.5) / 1e4)
            for x, y in product(range(1, 61), repeat=2)
        ],
    )
    max_cell_pieces = (
        CellGrid.fit(dense_df, max_coords=1000)
        .cut(dense_df)
        .groupBy("cell")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_cell_pieces <= 250


def test_fit_subdivides_dense_cluster_of_wide_thin_shapes(spark):
    dense_df = create_layer_df(
        spark, [box(0.3, n / 2**16, 0.56, (n + 0.5) / 2**16) for n in range(60_000)]
    )
    pieces_df = CellGrid.fit(dense_df).cut(dense_df)
    cell_stats_df = pieces_df.groupBy("cell").agg(
        F.count("*").alias("pieces"), F.sum("area").alias("area")
    )
    n_cells, max_cell_pieces, area = cell_stats_df.agg(
        F.count("*"), F.max("pieces"), F.sum("area")
    ).first()
    assert (
        n_cells > 200
        and max_cell_pieces <= 3200
        and area == pytest.approx(60_000 * 0.26 / 2**17)
    )


def test_skewed_cell_is_joined_across_tasks_when_subdivision_does_not_help(spark):
    skewed_df = create_layer_df(
        spark, [box(0.1, 0.1, 0.9, 0.5 + n / 1e5) for n in range(10_000)]
    )
    grid = CellGrid.fit(skewed_df)
    probe_df = grid.cut(create_layer_df(spark, [box(0.2, 0.2, 0.3, 0.3)]).drop("fid"))
    partition_counts = (
        join_within_distance(grid.cut(skewed_df), probe_df, grid)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert not grid.quartered and list(grid.piles) == [8]
    assert (
        len(partition_counts) >= 4
        and sum(row["count"] for row in partition_counts) == 10_000
    )


def test_fit_raises_coordinate_limit_uniformly_when_too_many_cells_exceed_it(
    spark, monkeypatch, caplog
):
    dense_df = create_layer_df(
        spark,
        [
            box(x / 64, y / 64, (x + 0.1) / 64, (y + 0.1) / 64)
            for x, y in product(range(64), repeat=2)
        ],
    )
    assert len(CellGrid.fit(dense_df, max_coords=200).quartered) == 85
    monkeypatch.setattr(cells, "MAX_LISTED_CELLS", 10)
    assert_rows_equal(
        CellGrid.fit(dense_df, max_coords=200)
        .cut(dense_df)
        .groupBy("cell")
        .count()
        .drop("cell"),
        [(256,)] * 16,
    )
    assert "doubling" in caplog.text


@pytest.mark.parametrize(
    "shape",
    [
        polygon([(0, 0), (1e-5, 0), (3 + 1e-5, 3), (3, 3)]),
        polygon(
            rectangle_ring(0.1, 0.1, 2.9, 2.9),
            rectangle_ring(0.10001, 0.10001, 2.89999, 2.89999),
        ),
        random_polygon(Random(1), 1, 1, 1, corners=3000),
    ],
    ids=["diagonal strip", "thin frame", "jagged"],
)
def test_all_sample_points_fall_inside_shape(spark, plane, shape):
    sites_df = create_df(
        spark,
        "ebsa",
        [{"fid": fid, "workshop": "sea", "geometry": shape} for fid in range(2)],
    )
    points_df = sample_points(CellGrid().cut(sites_df), "workshop", 12_000)
    n_points, n_inside = points_df.agg(
        F.count("*"), F.count_if(geo.holds(F.lit(shape), "x", "y"))
    ).first()
    assert n_points == n_inside == pytest.approx(12_000, abs=10)
    protected_area = box(-1, -1, 1.3, 0.9)
    expected_fraction = (
        plane.read(shape) & plane.read(protected_area)
    ).area / plane.read(shape).area
    estimates_df = coverage.estimate_protection_by_region(
        sites_df, create_df(spark, "mpa", [{"fid": 1, "geometry": protected_area}])
    )
    assert_rows_equal(
        estimates_df.select("any_frac"), [(expected_fraction,)] * 2, tolerance=0.005
    )


def test_region_split_into_parts_reports_single_total_area(spark, output):
    circle = [
        (math.cos(step * math.tau / 40_000), math.sin(step * math.tau / 40_000))
        for step in range(40_000)
    ]
    rows = [
        (n, "large" if n else "small", polygon([(3 * n + x, y) for x, y in circle]))
        for n in range(16)
    ]
    sites_df = create_df(spark, "fid long, workshop string, geometry binary", rows)
    areas = dict(
        sites_df.groupBy("workshop").agg(F.sum(geo.area_km2("geometry"))).collect()
    )
    expected = [("large", 2, areas["large"]), ("small", 1, areas["small"])]
    assert_rows_equal(upkeep.dissolve_regions(sites_df, "workshop", output), expected)
    assert_rows_equal(
        spark.read.parquet(f"{output}/regions").drop("geometry"),
        [("large", 0), ("large", 1), ("small", 0)],
    )


def test_cell_size_must_be_power_of_two():
    with pytest.raises(ValueError, match="power of two"):
        CellGrid(0.1)


RECTANGLES = st.lists(
    st.tuples(*[st.integers(-6, 6)] * 2, *[st.integers(1, 5)] * 2),
    min_size=1,
    max_size=8,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(RECTANGLES, RECTANGLES, st.sampled_from([0.5, 4.0]))
def test_clip_and_erase_areas_match_unit_square_counts(spark, left, right, cell_size):
    def dissolve_rectangles(rectangles):
        return overlay.dissolve(
            CellGrid(cell_size).cut(
                create_layer_df(
                    spark, [box(x, y, x + w, y + h) for x, y, w, h in rectangles]
                )
            )
        )

    left_squares, right_squares = (
        {
            square
            for x, y, w, h in side
            for square in product(range(x, x + w), range(y, y + h))
        }
        for side in (left, right)
    )
    for operator, expected_squares in (
        (overlay.clip, left_squares & right_squares),
        (overlay.erase, left_squares - right_squares),
    ):
        areas = collect_rows(
            operator(dissolve_rectangles(left), dissolve_rectangles(right)).select(
                "area"
            )
        )
        assert sum(area for (area,) in areas) == len(expected_squares)


def test_spatial_semi_join_returns_full_rows_matching_join_keys(spark):
    schema = "fid long, code string, geometry binary"
    rows = [
        (1, "A", box(0, 0, 2, 2)),
        (2, "B", box(0, 0, 2, 2)),
        (3, None, box(0, 0, 2, 2)),
        (4, "A", box(5, 5, 6, 6)),
    ]
    right_df = create_df(
        spark, schema, [(1, "A", box(2, 2, 3, 3)), (2, None, box(0, 0, 1, 1))]
    )
    assert_rows_equal(
        layers.spatial_semi_join(
            create_df(spark, schema, rows), "fid", right_df, ["code"]
        ),
        rows[:1],
    )
    assert_rows_equal(
        layers.spatial_semi_join(create_df(spark, schema, rows), "fid", right_df),
        rows[:3],
    )


@pytest.mark.parametrize("max_cell_pieces", [1000, 3])
def test_cluster_by_distance_with_and_without_condensing_dense_cells(
    spark, shapes, repaired, max_cell_pieces
):
    edges = [
        (a, b)
        for a, b in combinations(repaired, 2)
        if repaired[a].distance(repaired[b]) <= 0.1
    ]
    result = cluster_by_distance(
        create_layer_df(spark, shapes), "fid", 0.1, max_cell_pieces=max_cell_pieces
    )
    assert_rows_equal(result, connected_component_labels(repaired, edges).items())


@pytest.mark.parametrize("crowd", [0, 150])
def test_nearest_matches_brute_force_at_any_distance(
    spark, plane, shapes, repaired, crowd
):
    rng = Random(6)
    targets = [
        random_polygon(rng, rng.uniform(-170, 170), rng.uniform(-80, 80), 3)
        for _ in range(15)
    ]
    targets += [
        None,
        box(0.4, 0.4, 0.5, 0.5),
        box(0.4, 0.4, 0.5, 0.5),
        box(-1.3, 1, -1.2, 1.1),
    ]
    targets += [
        random_polygon(rng, rng.gauss(-0.3, 0.003), rng.gauss(0.7, 0.003), 1e-4)
        for _ in range(crowd)
    ]
    target_shapes = {fid: plane.read(wkb) for fid, wkb in enumerate(targets) if wkb}
    nearest_ids = {
        fid: min(
            target_shapes,
            key=lambda target_id: round(shape.distance(target_shapes[target_id]), 9),
        )
        for fid, shape in repaired.items()
    }
    result = nearest(
        create_layer_df(spark, shapes),
        "fid",
        create_layer_df(spark, targets).toDF("target", "geometry"),
        "target",
    )
    assert_rows_equal(
        result,
        [
            (fid, target_id, repaired[fid].distance(target_shapes[target_id]))
            for fid, target_id in nearest_ids.items()
        ],
    )


def test_nearest_does_not_shuffle_target_geometry_once_per_source(
    spark, plane, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = Random(8)
    angles = [2 * math.pi * (step % 3000) / 3000 for step in range(3001)]
    discs = [
        polygon([(n + 0.5 + math.cos(t) / 9, 0.5 + math.sin(t) / 9) for t in angles])
        for n in range(8)
    ]
    positions = [
        (n % 8 + rng.uniform(0.4, 0.6), rng.uniform(0.7, 0.9)) for n in range(64)
    ]
    squares = [box(x, y, x + 0.01, y + 0.01) for x, y in positions]
    expected = [
        (n, n % 8, plane.read(square).distance(plane.read(discs[n % 8])))
        for n, square in enumerate(squares)
    ]
    with shuffles(spark) as stages:
        result = nearest(
            create_layer_df(spark, squares),
            "fid",
            create_layer_df(spark, discs).toDF("target", "geometry"),
            "target",
        )
        assert_rows_equal(result, expected)
    assert 0 < sum(stage.bytes_written for stage in stages) < 3 * sum(map(len, discs))


def test_nearest_returns_nulls_without_targets(spark):
    result = nearest(
        create_layer_df(spark, [BOW_TIE, None]),
        "fid",
        create_layer_df(spark, [EMPTY]).toDF("target", "geometry"),
        "target",
    )
    assert_rows_equal(result, [(0, None, None)])


def test_dissolve_merges_chain_across_cells_but_not_polygons_touching_at_corners(
    spark, output
):
    chain = [box(3 * i, 0, 3 * i + 3, 1) for i in range(10)]
    shapes = [
        multipolygon(box(30, 1, 31, 2), box(-5, 0.5, -4.5, 1)),
        *chain,
        chain[0],
        None,
    ]
    assert_rows_equal(
        upkeep.dissolve_to_polygons(create_layer_df(spark, shapes), output),
        [
            (0, 0, 1, 0.25, -5.0, 0.5, -4.5, 1.0),
            (0, 1, 1, 1.0, 30.0, 1.0, 31.0, 2.0),
            (1, 0, 11, 30.0, 0.0, 0.0, 30.0, 1.0),
        ],
    )


def test_duplicate_geometries_yield_each_pair_once(spark):
    rows = [
        {"fid": fid, "geometry": box(0, 0, 1, 1) if fid else box(1, 0, 2, 1)}
        for fid in range(701)
    ]
    pairs_df = upkeep.find_overlapping_protected_areas(create_df(spark, "mpa", rows))
    counts_df = pairs_df.groupBy("shared_area").agg(
        F.count("*"), F.count_distinct("fid_a", "fid_b")
    )
    assert_rows_equal(counts_df, [(0.0, 700, 700), (1.0, 244_650, 244_650)])
