import math
from collections import Counter
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    random_text,
    split_words,
)
from tests.support.frames import create_df
from tideline.llm import quality, queries, sieve
from tideline.llm.batches import read_table

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("aab é#  \n\r", k=rng.randint(0, 60))) for _ in range(500)
    ]
    rows = collect_sorted(
        quality.with_quality_signals(create_documents_df(spark, texts))
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(counted, texts)
    )


def test_computes_signals_used_by_quality_rules(spark):
    row = quality.with_quality_signals(
        create_documents_df(spark, ["THE cat | the été!\n\n42 | |"])
    ).first()
    columns = [
        "n_lines",
        "n_letters",
        "n_capitals",
        "n_stops",
        "n_letterless_words",
        "n_distinct_words",
        "n_top_word",
    ]
    assert [row[name] for name in columns] == [2, 12, 3, 1, 4, 6, 3]


def test_fit_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    true_accuracies = {
        "a": (0.9, 0.95),
        "b": (0.6, 0.99),
        "c": (0.8, 0.7),
        "d": (0.7, 0.9),
    }
    is_good = rng.random(30_000) < 0.7
    is_correct = [
        rng.random(30_000) < np.where(is_good, good_accuracy, bad_accuracy)
        for bad_accuracy, good_accuracy in true_accuracies.values()
    ]
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((4, 30_000)) < 0.8)
    votes_df = create_df(
        spark, "a int, b int, c int, d int", np.transpose(votes).tolist()
    )
    model = quality.fit(votes_df, {name: F.col(name) for name in true_accuracies})
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert np.allclose(
        list(model.accuracies.values()), list(true_accuracies.values()), atol=0.025
    )


def test_keeps_document_failing_one_rule_and_drops_corrupted_documents(spark):
    rng = Random(1)
    clean_texts = [random_text(rng, 200) for _ in range(300)]
    # Deliberately corrupted texts.
    corrupted_texts = [text.replace(" ", "### ") for text in clean_texts[:20]] + [
        text.replace(" ", " | ") for text in clean_texts[20:40]
    ]
    unpunctuated = clean_texts[0].replace(".", "")
    kept_flags = [
        row.kept
        for row in collect_sorted(
            quality.score_documents(
                quality.with_quality_signals(
                    create_documents_df(
                        spark, [*clean_texts, unpunctuated, *corrupted_texts]
                    )
                )
            )
        )
    ]
    assert kept_flags == [True] * 301 + [False] * 40
    assert (
        quality.filter_by_quality(create_documents_df(spark, clean_texts)).count()
        == 300
    )


def test_quality_query_agrees_with_labels(spark, data_dir):
    rows = collect_sorted(queries.quality_verdicts(spark, data_dir))
    docs = collect_sorted(read_table(spark, data_dir, "documents"))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == [
        counted(doc.text) for doc in docs
    ]
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = dict(
        read_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .dropna()
        .collect()
    )
    scored_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in scored_rows]) > 0.97


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark):
    clean_text = random_text(Random(2), 60_000)
    docs = create_documents_df(spark, [clean_text, *EDGE_CASE_TEXTS]).withColumns(
        {"kept": F.lit("mine"), "n_words": F.lit(None)}
    )
    docs = docs.withColumn("doc_id", F.nullif("doc_id", F.lit(0)))
    assert (
        list(map(tuple, quality.filter_by_quality(docs.union(docs)).collect()))
        == [(None, clean_text, "web", "mine", None)] * 2
    )
    assert quality.filter_by_quality(docs.limit(0)).collect() == []


def test_drops_mixed_low_quality_documents_when_they_are_the_majority(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    signals = (
        quality.with_quality_signals(docs.join(labels, "doc_id"))
        .filter("n_words >= 50")
        .drop("text")
        .toArrow()
    )
    low_quality, high_quality = (
        signals.filter(pc.field("quality") == label) for label in (0, 1)
    )
    corpus = pa.concat_tables(
        [low_quality, high_quality[: len(low_quality) * 3 // 7]] * 20
    )
    keep_rates = dict(
        quality.score_documents(spark.createDataFrame(corpus))
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    )
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.95


def test_model_is_em_fixed_point_and_matches_reference_posterior(spark):
    votes = (
        [(1, 1, 1)] * 900
        + [(-1, -1, 1)] * 60
        + [(-1, -1, -1)] * 90
        + [(0, 1, -1)] * 30
        + [(0, 0, 0)] * 5
    )
    votes_df = create_df(spark, "a int, b int, c int", votes)
    rules = {name: F.col(name) for name in "abc"}
    model = quality.fit(votes_df, rules)

    def compute_posterior(row):
        joint = [
            prior
            * math.prod(
                {-1: rate, 0: 1, 1: 1 - rate}[vote]
                for vote, rate in zip(row, fail_rates)
            )
            for prior, fail_rates in zip(model.shares, model.fails)
        ]
        return joint[0] / sum(joint)

    posteriors = [
        probability
        for (probability,) in votes_df.select(model.posterior(rules)).collect()
    ]
    assert posteriors == pytest.approx(list(map(compute_posterior, votes)))
    assert model.good_share == pytest.approx(
        (sum(posteriors) + 20 * 0.8) / (len(votes) + 20), abs=1e-6
    )
    weighted_failures, weighted_votes = (
        sum(compute_posterior(row) for row in votes if row[2] in vote_values)
        for vote_values in ([-1], [-1, 1])
    )
    assert model.fails[0, 2] == pytest.approx(
        (weighted_failures + 20 * 0.02) / (weighted_votes + 20), abs=1e-6
    )


def test_filter_does_not_checkpoint_text_and_is_exact_with_saturated_bloom_filter(
    spark, monkeypatch
):
    clean_texts = [random_text(Random(seed), 100) for seed in range(200)]
    # Deliberately corrupted texts.
    docs = create_documents_df(
        spark, clean_texts + [text.replace(" ", " | ") for text in clean_texts[:50]]
    )
    checkpointed_types = set()
    original_checkpoint = quality.checkpoint
    monkeypatch.setattr(
        quality,
        "checkpoint",
        lambda df: checkpointed_types.update(dict(df.dtypes).values())
        or original_checkpoint(df),
    )
    monkeypatch.setattr(sieve, "split", partial(sieve.split, max_words=1))
    assert [
        row.text for row in collect_sorted(quality.filter_by_quality(docs))
    ] == clean_texts
    assert checkpointed_types == {"bigint"}
