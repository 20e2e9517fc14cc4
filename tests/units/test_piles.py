"""Tests for skewed cells, which contain more geometries than a single task should union or join."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df, create_layer_df
from tests.support.shapes import box, polygon
from tideline.functions import boxes
from tideline.functions import geometry as geo
from tideline.operators import layers, overlay, sweep
from tideline.operators.cells import CellGrid
from tideline.runtime import checkpoint


def test_skewed_cell_is_unioned_in_levels_with_bounded_fan_in(spark):
    count = 60_000
    skewed_df = create_layer_df(
        spark, [box(0.1, 0.1 + n / 2**20, 0.9 - n / 2**20, 0.9) for n in range(count)]
    ).repartition(8)
    grid = CellGrid.fit(skewed_df)
    pieces_df = checkpoint(grid.cut(skewed_df).select("cell", "geometry"))
    union_levels = overlay.iter_union_levels(pieces_df, ["cell"], grid)
    input_counts = [
        [row.n_inputs for row in level_df.drop("geometry").collect()]
        for level_df in union_levels
    ]
    assert [len(level) for level in input_counts] == [32, 8, 2, 1] and sum(
        input_counts[0]
    ) == count
    assert (
        max(input_counts[0]) < 2100
        and max(max(level) for level in input_counts[1:]) == overlay.FAN_IN
    )
    assert_rows_equal(overlay.dissolve(pieces_df, grid=grid).select("area"), [(0.64,)])


def test_dissolve_keeps_row_for_skewed_key_with_zero_area(spark):
    degenerate_polygon = polygon([(n / 40_000, 0) for n in range(40_000)])
    rows = (
        [("flat", degenerate_polygon)] * 5
        + [(None, degenerate_polygon)] * 5
        + [(None, box(0, 0, 2, 1)), ("light", degenerate_polygon)]
    )
    dissolved_df = layers.dissolve(
        create_df(spark, "key string, geometry binary", rows), ["key"]
    )
    expected = [("flat", 0, 0.0), (None, 0, 2.0), ("light", 0, 0.0)]
    assert_rows_equal(
        dissolved_df.select("key", "part_no", geo.area("geometry")), expected
    )


@pytest.mark.parametrize("upright", [False, True])
def test_sweep_join_candidate_count_matches_intersecting_pairs(spark, upright):
    count, lower_bound = 20_000, F.col("id") / 2**15
    bounds = [F.lit(0.1), lower_bound, F.lit(0.9), lower_bound + 1 / 2**15]
    strips_df = spark.range(count).select(
        F.lit(0).alias("cell"), boxes.of(*[bounds[n ^ upright] for n in range(4)])
    )
    candidates_df = sweep.sweep_join(
        strips_df.toDF("cell", "a"),
        strips_df.toDF("cell", "b"),
        ["cell"],
        F.col("a"),
        F.col("b"),
    )
    n_candidates, n_intersecting = candidates_df.agg(
        F.count("*"), F.count_if(boxes.near(F.col("a"), F.col("b")))
    ).first()
    assert n_candidates == n_intersecting == 3 * count - 2


def test_sweep_join_finds_each_pair_once_across_multiple_leaf_levels(
    spark, monkeypatch
):
    monkeypatch.setattr(sweep, "LEAF_ROWS", 8)
    rng = Random(2)

    def make_join_input(name):
        corners = [(rng.randint(-9, 9), rng.randint(-9, 9)) for _ in range(300)]
        extents = [
            (x, y, x + rng.choice([0, 1, 8]), y + rng.choice([0, 1, 8]))
            for x, y in corners
        ]
        rows = [
            (rng.choice([1, 1, 2, None]), row_id, extent)
            for row_id, extent in enumerate(extents)
        ]
        schema = f"key int, {name}_id int, {name} struct<xmin:double,ymin:double,xmax:double,ymax:double>"
        return rows, create_df(spark, schema, rows)

    (left_rows, left_df), (right_rows, right_df) = make_join_input(
        "a"
    ), make_join_input("b")
    expected = [
        (left_key, left_id, right_id)
        for left_key, left_id, a in left_rows
        for right_key, right_id, b in right_rows
        if left_key == right_key
        and left_key is not None
        and a[0] <= b[2]
        and b[0] <= a[2]
        and a[1] <= b[3]
        and b[1] <= a[3]
    ]
    joined_df = sweep.sweep_join(
        left_df, right_df, ["key"], F.col("a"), F.col("b")
    ).filter(boxes.near(F.col("a"), F.col("b")))
    assert_rows_equal(joined_df.select("key", "a_id", "b_id"), expected)
