"""Tests for relational operators, row numbering and connected components."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.dataset import group_by
from tests.support.frames import create_df
from tests.support.graphs import connected_component_labels
from tideline.operators import tables
from tideline.operators.components import with_connected_component
from tideline.operators.ranking import with_group_index, top_k, with_global_index


def test_row_numbering_handles_skewed_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", None, "a", "z"]), fid)
        for fid in rng.sample(range(10**12), 2000)
    ]
    df = create_df(spark, "key string, fid long", rows)
    rows_desc = sorted(rows, key=lambda row: -row[1])
    expected = [
        (*row, n)
        for group in group_by(rows_desc, lambda row: row[0]).values()
        for n, row in enumerate(group, start=1)
    ]
    assert_rows_equal(
        with_group_index(df, ["key"], [F.desc("fid")], "n", start=1), expected
    )
    assert_rows_equal(
        top_k(df, ["key"], [F.desc("fid")], 3, "n"),
        [row for row in expected if row[2] <= 3],
    )
    assert_rows_equal(
        with_global_index(df, [F.desc("fid")], "n"),
        [(*row, n) for n, row in enumerate(rows_desc)],
    )


@pytest.mark.parametrize("links_per_task", [10_000, 50])
def test_connected_components_of_chains_stars_and_isolated_nodes(spark, links_per_task):
    nodes = Random(2).sample(range(-5000, 5000), 900)
    chain, star = nodes[:500], nodes[500:800]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(nodes[800:840], nodes[840:880]),
    ]
    nodes_df = create_df(spark, "node long", [(node,) for node in nodes])
    result = with_connected_component(
        nodes_df,
        "node",
        create_df(spark, "a long, b long", edges * 2),
        links_per_task=links_per_task,
    )
    assert_rows_equal(result, connected_component_labels(nodes, edges).items())


def test_keep_first_and_keep_latest_return_full_rows_including_nulls(spark):
    df = create_df(
        spark,
        "key string, n int, note string",
        [("a", 1, None), ("a", 2, "b"), ("a", 3, None), (None, 4, "d")],
    )
    assert_rows_equal(
        tables.keep_first(df, ["key"], "n"), [("a", 1, None, 3), (None, 4, "d", 1)]
    )
    assert_rows_equal(
        tables.keep_latest(df, ["key"], ["n"]), [("a", 3, None), (None, 4, "d")]
    )
    assert_rows_equal(
        df.groupBy("key").agg(tables.first_non_null("note", "n")),
        [("a", "b"), (None, "d")],
    )


def test_exclude_keeps_nulls_and_lookup_fills_only_nulls(spark):
    df = create_df(
        spark,
        "name string, code string",
        [("a", None), ("b", None), ("b", "OLD"), (None, None)],
    )
    filled_df = tables.fill_from_lookup(
        tables.exclude(df, "name", ["a"]), "code", "name", {"b": "NEW"}
    )
    assert_rows_equal(filled_df, [("b", "NEW"), ("b", "OLD"), (None, None)])
    assert_rows_equal(
        tables.fill_from_lookup(tables.exclude(df, "name", []), "code", "name", {}), df
    )


def test_union_layers_merges_column_names_and_types(spark):
    first_df = create_df(
        spark,
        "`Site No` int, Name string, NAME string, `v1.0` double",
        [(1, None, "reef", 0.5)],
    )
    second_df = create_df(spark, "site_no string, depth double", [("2a", 3.5)])
    union_df = tables.union_layers(first_df, second_df)
    assert union_df.columns == ["site_no", "name", "v1.0", "depth"]
    assert_rows_equal(union_df, [("1", "reef", 0.5, None), ("2a", None, None, 3.5)])
