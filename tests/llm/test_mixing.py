from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENTS, collect_sorted, split_words
from tests.support.frames import create_df
from tideline.llm import mixing, queries
from tideline.llm.batches import read_table


def test_allocate_budget_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 45, "empty": 0, "unwanted": 9}
    weights = {"a": 3, "b": 1, "c": 2, "empty": 5}
    assert mixing.allocate_budget(sizes, weights, 200, 2) == {
        "a": 20,
        "b": 90,
        "c": 90,
        "empty": 0,
        "unwanted": 0,
    }
    assert mixing.allocate_budget(sizes, weights, 9999, 2) == {
        "a": 20,
        "b": 200,
        "c": 90,
        "empty": 0,
        "unwanted": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        mixing.allocate_budget(sizes, {"a": -1}, 200, 2)


def test_each_source_is_within_one_document_of_target(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.source_mix(spark, data_dir).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (doc_id, len(split_words(texts[doc_id]))) for doc_id in texts
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
        assert all(
            abs(row.copies - target / row.source_size) < 1 and row.copies <= 2
            for row in source_rows
        )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    rows = [
        (doc_id, "word " * 100, source)
        for doc_id, source in enumerate(["a", None, "B", "é"])
    ]
    sampled_df = mixing.sample_with_cyclic_weights(
        create_df(spark, DOCUMENTS, rows), share=0.9
    )
    assert {row.source: row.target for row in sampled_df.collect()} == {
        "B": 120,
        "a": 40,
        "é": 80,
        None: 120,
    }


def test_mix_depends_on_seed_but_not_partitioning(spark, configure):
    rng = Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 5), "hot" if doc_id % 4 else "rare")
        for doc_id in range(800)
    ]
    docs = create_df(spark, DOCUMENTS, rows)
    weights = {"hot": 2, "rare": 1}
    baseline = collect_sorted(mixing.mix_sources(docs, weights))
    assert collect_sorted(mixing.mix_sources(docs, weights, seed=1)) != baseline
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_sorted(mixing.mix_sources(docs.repartition(7), weights)) == baseline


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (1, "c", None),
        (None, "d " * 50_000, "s"),
        (2, None, "wordless"),
    ]
    docs = create_df(spark, DOCUMENTS, rows).withColumns(
        {name: F.lit(name) for name in ("size", "copies", "unit")}
    )
    mixed_df = mixing.mix_sources(docs, {None: 1, "s": 1, "wordless": 1}, share=2)
    assert Counter(map(tuple, mixed_df.collect())) == Counter(
        [(*row, "size", "copies", "unit") for row in rows[:4]] * 2
    )
    assert mixing.mix_sources(docs.limit(0), {"s": 1}).collect() == []


def test_duplicate_rows_are_sampled_individually_to_reach_target(spark, tmp_path):
    docs = create_df(
        spark,
        f"{DOCUMENTS}, row int",
        [(1, "word " * 100, "s", i) for i in range(1000)],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert Counter(
        row.taken for row in queries.source_mix(spark, str(tmp_path)).collect()
    ) == {100: 500, 200: 500}
    copies_per_row = Counter(
        row.row for row in mixing.mix_sources(docs, {"s": 1}, share=1.25).collect()
    )
    assert Counter(copies_per_row.values()) == {1: 750, 2: 250}


def test_copy_counts_match_systematic_sampling(spark):
    docs = create_df(
        spark, DOCUMENTS, [(size, "w " * size, "s") for size in range(1, 200)]
    )
    copies = [
        row.copies
        for row in collect_sorted(mixing.sample_with_cyclic_weights(docs, share=1.3125))
    ]
    cumsums_by_offset = [
        [(offset + 21 * count) // 16 for count in range(200)] for offset in range(16)
    ]
    assert copies in [
        [after - before for before, after in pairwise(cumsum)]
        for cumsum in cumsums_by_offset
    ]
