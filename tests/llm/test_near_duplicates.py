from collections import Counter, defaultdict
from fractions import Fraction
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    random_text,
    shingles,
)
from tests.support.frames import create_df
from tideline.llm import crowds, near_duplicates, queries, sieve
from tideline.llm.batches import bytes_of, read_table
from tideline.llm.minhash import SimilarityCriterion, min_required_matches


def exact_groups(texts, size, threshold):
    """Group texts by exact Jaccard similarity, comparing every pair that shares a shingle."""
    shingle_sets, inverted_index, groups = (
        {doc_id: shingles(text, size) for doc_id, text in texts.items()},
        defaultdict(list),
        {},
    )
    for doc_id, doc_shingles in shingle_sets.items():
        group = {doc_id}
        for other_id, n_shared in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if n_shared >= Fraction(threshold) * (
                len(doc_shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                group |= groups[other_id]
        groups |= dict.fromkeys(group, group)
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in sorted(shingle_sets)
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def fill_template(template, values):
    """Build a templated document by replacing every sixteenth word with a slot value."""
    words = template.split()
    words[8::16] = [f"slot{slot}value{value}" for slot, value in enumerate(values)]
    return " ".join(words)


def mutate_values(values, rng, n_changes):
    changed_slots = rng.sample(range(len(values)), n_changes)
    return [
        (value + rng.randint(1, 7)) % 8 if slot in changed_slots else value
        for slot, value in enumerate(values)
    ]


def test_groups_query_matches_brute_force(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert list(
        map(tuple, collect_sorted(queries.near_duplicate_groups(spark, data_dir)))
    ) == exact_groups(texts, 3, "0.85")


def test_groups_dense_clusters_chains_and_shared_passages_across_tiles(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = Random(0)
    original = random_text(rng, 120)
    passage = random_text(rng, 100)
    chain = [random_text(rng, 150)]
    for _ in range(60):
        chain.append(apply_random_edits(chain[-1], rng, 3))
    cluster = [apply_random_edits(original, rng, rng.randint(0, 4)) for _ in range(200)]
    variants = [apply_random_edits(text, rng, 2) for text in cluster[:80]]
    shared_passage_texts = [
        f"{passage} {random_text(rng, rng.randint(5, 40))}" for _ in range(120)
    ]
    texts = chain + cluster + variants + shared_passage_texts + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    groups_df = near_duplicates.group(create_documents_df(spark, texts), block_nodes=16)
    assert list(map(tuple, collect_sorted(groups_df))) == exact_groups(
        dict(enumerate(texts)), 5, "0.8"
    )


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = Random(3)
    original_tiles = near_duplicates._tiles
    tile_inputs = []
    passage = random_text(rng, 150)
    texts = [f"{passage} {random_text(rng, rng.randint(40, 60))}" for _ in range(1000)]
    texts += [apply_random_edits(text, rng, rng.randint(2, 6)) for text in texts[:60]]
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda df, *args: tile_inputs.append(df) or original_tiles(df, *args),
    )
    groups_df = near_duplicates.group(create_documents_df(spark, texts), block_nodes=2)
    assert list(map(tuple, collect_sorted(groups_df))) == exact_groups(
        dict(enumerate(texts)), 5, "0.8"
    )
    assert tile_inputs[1].groupBy("bucket").count().agg(F.max("count")).first()[0] < 60


def test_finds_all_templated_document_matches_inside_and_outside_cluster(spark):
    rng, texts = Random(5), []
    for template, weights in (
        (random_text(rng, 240), [1] * 8),
        (random_text(rng, 240), [9] + [1] * 7),
    ):
        slot_values = [rng.choices(range(8), weights, k=15) for _ in range(110)]
        # Six changed slots put a pair just above the similarity threshold; seven put it just below.
        slot_values += [
            mutate_values(values, rng, rng.randint(5, 7)) for values in slot_values[:60]
        ]
        slot_values += [mutate_values(values, rng, 6) for values in slot_values[-20:]]
        templated_texts = [fill_template(template, values) for values in slot_values]
        texts += templated_texts + [
            " ".join(text.split()[rng.randint(25, 45) :])
            for text in templated_texts[:20]
        ]
    groups_df = near_duplicates.group(
        create_documents_df(spark, texts), SimilarityCriterion(3, 0.85), block_nodes=8
    )
    expected = exact_groups(dict(enumerate(texts)), 3, "0.85")
    assert list(map(tuple, collect_sorted(groups_df))) == expected
    assert 100 < sum(is_kept for *_, is_kept in expected) < 300


def test_tile_row_count_scales_subquadratically_for_templated_documents(
    spark, monkeypatch
):
    rng, tile_dfs = Random(6), []
    for module, name in ((near_duplicates, "_tiles"), (crowds, "tiles")):
        tiles = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda *args, tiles=tiles: tile_dfs.append(tiles(*args)) or tile_dfs[-1],
        )

    def count_tile_rows(n_texts):
        template, slot_values = random_text(rng, 400), [
            rng.choices(range(8), k=25) for _ in range(n_texts - 50)
        ]
        slot_values += [mutate_values(values, rng, 10) for values in slot_values[:50]]
        tile_dfs.clear()
        groups_df = near_duplicates.group(
            create_documents_df(
                spark, [fill_template(template, values) for values in slot_values]
            ),
            SimilarityCriterion(3, 0.85),
        )
        assert [row.component_id for row in collect_sorted(groups_df)] == [
            *range(n_texts - 50),
            *range(50),
        ]
        return sum(df.count() for df in tile_dfs)

    assert count_tile_rows(4000) < 2.5**2 * count_tile_rows(1000)


def test_similarity_threshold_is_inclusive(spark):
    lengths = {"a": (22, 19), "b": (102, 86)}
    texts = [
        " ".join(f"{prefix}{i}" for i in range(length))
        for prefix in lengths
        for length in lengths[prefix]
    ]
    groups_df = near_duplicates.group(
        create_documents_df(spark, [*texts, "Éa B", "Éa  b", "éa b"]),
        SimilarityCriterion(3, 0.85),
    )
    assert [row.component_id for row in collect_sorted(groups_df)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


@pytest.mark.parametrize("compared", [32, 128, 352])
def test_pruning_bound_matches_posterior(compared):
    def posterior_above_threshold(matches):
        rates = np.linspace(0, 1, 400_001)[1:-1]
        density = np.exp(
            matches * np.log(rates) + (compared - matches) * np.log1p(-rates)
        )
        return density[rates >= 0.85].sum() / density.sum()

    min_matches = min_required_matches(compared, 0.85, 1e-5)
    assert (
        posterior_above_threshold(min_matches - 1)
        < 1e-5
        <= posterior_above_threshold(min_matches)
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    rng, criterion = Random(1), SimilarityCriterion()
    originals = [random_text(rng, 200) for _ in range(200)]
    texts = originals + [
        apply_random_edits(text, rng, 4 if i < 100 else 18)
        for i, text in enumerate(originals)
    ]
    signatures = bytes_of(criterion.sketch(pa.array(texts))["signature"])[0].reshape(
        400, -1
    )
    assert criterion.plausible(signatures, np.arange(200), np.arange(200, 400))[
        0
    ].tolist() == list(range(100))


def test_handles_nulls_duplicates_ties_and_column_name_collisions(spark):
    rng = Random(2)
    a = random_text(rng, 40_000)
    b = random_text(rng, 80)
    c = random_text(rng, 80)
    d = random_text(rng, 80)
    rows = [
        (5, a),
        (5, a),
        (3, f"{a} more"),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
        (None, f"{d} more"),
    ]
    docs = create_df(
        spark, DOCUMENTS, [(*row, None) for row in [*rows, (8, None), (9, None)]]
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("digest", "kept", "node")}
    )
    actual = Counter(
        (row.doc_id, row.component_id, row.kept)
        for row in near_duplicates.group(docs).collect()
    )
    representatives = {
        (3, 3, True): 1,
        (7, 7, True): 3,
        (8, 8, True): 1,
        (9, 9, True): 1,
    }
    assert actual == {
        (5, 3, False): 2,
        (None, 3, False): 1,
        (None, None, True): 2,
        **representatives,
    }
    deduplicated_df = near_duplicates.deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert [(row.doc_id, row.kept) for row in collect_sorted(deduplicated_df)] == [
        (doc_id, "mine") for doc_id in (3, 7, 7, 8, 9, None)
    ]
    assert near_duplicates.deduplicate(docs.limit(0)).collect() == []


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
def test_deduplication_is_unaffected_by_bloom_filter_saturation(
    spark, monkeypatch, max_words
):
    rng = Random(4)
    texts = [random_text(rng, 120) for _ in range(150)]
    texts += [
        apply_random_edits(text, rng, rng.randint(0, 5)) for text in texts[:80]
    ] + [texts[0]] * 100
    monkeypatch.setattr(sieve, "split", partial(sieve.split, max_words=max_words))
    docs = create_documents_df(spark, texts).withColumn(
        "a.b", F.create_map(F.lit("count"), "doc_id")
    )
    deduplicated_df = near_duplicates.deduplicate(
        docs.union(docs.filter("doc_id % 7 = 0"))
    )
    expected_ids = [
        doc_id
        for doc_id, _, _, is_kept in exact_groups(dict(enumerate(texts)), 5, "0.8")
        if is_kept
    ]
    assert list(map(tuple, collect_sorted(deduplicated_df))) == [
        (doc_id, texts[doc_id], "web", {"count": doc_id}) for doc_id in expected_ids
    ]
