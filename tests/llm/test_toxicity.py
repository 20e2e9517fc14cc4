import math
import re
from collections import Counter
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
)
from tests.support.frames import create_df
from tideline.llm import queries, toxicity
from tideline.llm.batches import read_table

LABELS_SCHEMA = "doc_id long, grade int"
# Synthetic placeholders for mildly, strongly and severely toxic words.
TOXIC_WORDS_BY_GRADE = [[], ["wuff", "wyxx"], ["zzark", "zorv"], ["qqex", "quvv"]]


@pytest.fixture(scope="module")
def graded(spark):
    rng = Random(2)
    grades = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(800)]
    texts = [
        " ".join(
            [
                random_text(rng, 60),
                *rng.choices(TOXIC_WORDS_BY_GRADE[grade], k=2 * bool(grade)),
            ]
        )
        for grade in grades
    ]
    docs_df = create_documents_df(spark, texts)
    model = toxicity.fit(
        toxicity.build_training_examples(
            docs_df, create_df(spark, LABELS_SCHEMA, list(enumerate(grades))[:600])
        )
    )
    return docs_df, grades, model


def test_predicts_held_out_grades(graded):
    docs_df, grades, model = graded
    rows = collect_sorted(model.score(docs_df))[600:]
    assert np.all(np.diff(model.thresholds) > 0) and len(model.thresholds) == 3
    assert (
        np.mean([row.severity_grade == grade for row, grade in zip(rows, grades[600:])])
        > 0.97
    )
    assert (
        np.mean(
            [
                abs(row.expected_severity - grade)
                for row, grade in zip(rows, grades[600:])
            ]
        )
        < 0.1
    )


def test_thresholds_equal_cumulative_log_odds_without_features(spark):
    docs_df = create_documents_df(spark, [str(i) for i in range(100)])
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        list(enumerate(np.repeat([0, 1, 2], [50, 30, 20]).tolist())),
    )
    assert toxicity.fit(
        toxicity.build_training_examples(docs_df, labels_df)
    ).thresholds == pytest.approx([0, np.log(4)], abs=0.01)


def test_scores_match_reference_implementation(spark, graded):
    model, rng = graded[2], Random(4)
    weights = dict(zip(model.features.tolist(), model.weights))

    def compute_expected_severity(text):
        words = re.findall(r"[^\W\d_]+", text.lower())
        n_passages = math.ceil(len(words) / toxicity.PASSAGE_WORDS)
        odds = []
        for passage_index in range(n_passages):
            passage_words = [
                word
                for position, word in enumerate(words)
                if position * n_passages // len(words) == passage_index
            ]
            feature_counts = Counter(
                toxicity.extract_word_features(pa.array(passage_words))[0]
                .ravel()
                .tolist()
            )
            score = sum(
                weights.get(feature, 0) * math.sqrt(n)
                for feature, n in feature_counts.items()
            )
            odds.append(math.exp(score / (1 + len(passage_words) / 200) ** 0.25))
        return sum(
            1 / (1 + math.exp(threshold) / np.mean(odds))
            for threshold in model.thresholds
        )

    texts = [
        f"{random_text(rng, size)} Été—{word.upper()}!"
        for size in (5, 599, 2000)
        for word in ("wuff", "zorv", "ok")
    ]
    actual = [
        row.expected_severity
        for row in collect_sorted(model.score(create_documents_df(spark, texts)))
    ]
    assert actual == pytest.approx(
        list(map(compute_expected_severity, texts)), rel=1e-5
    )


def test_predictions_are_robust_to_typography_and_length(spark, graded):
    long_text = random_text(Random(5), 100_000)
    toxic_text = "ba qqex ko quvv qqex"
    quoted_text = " ".join(f"“{word}”" for word in toxic_text.split())
    texts = [
        toxic_text,
        quoted_text,
        toxic_text.replace(" ", "\N{NO-BREAK SPACE}"),
        f"{long_text} {toxic_text} {long_text}",
        long_text,
    ]
    assert [
        row.toxic
        for row in collect_sorted(graded[2].score(create_documents_df(spark, texts)))
    ] == [True] * 4 + [False]


def test_learns_large_toxic_vocabulary(spark):
    # Use 1,500 unrelated synthetic words as the toxic vocabulary.
    rng = Random(6)
    toxic_words = ["".join(rng.choices("cfhjqvwxyz", k=8)) for _ in range(1500)]
    texts = [
        " ".join([random_text(rng, 12), *rng.choices(toxic_words, k=3 * (doc_id % 2))])
        for doc_id in range(9000)
    ]
    docs_df = create_documents_df(spark, texts)
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(8000)]
    )
    model = toxicity.fit(toxicity.build_training_examples(docs_df, labels_df))
    predictions = [
        row.toxic
        for row in collect_sorted(model.score(docs_df.filter("doc_id >= 8000")))
    ]
    assert np.mean(predictions[1::2]) > 0.95 and np.mean(predictions[0::2]) < 0.01


def test_recall_and_false_positive_rate_on_held_out_corpus(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    examples_df = toxicity.build_training_examples(
        docs_df, labels_df.filter("doc_id % 5 > 0"), grade="toxic"
    )
    held_out_df = docs_df.join(
        labels_df.filter("doc_id % 5 = 0")
        .selectExpr("doc_id", "toxic = 1 as label")
        .dropna(),
        "doc_id",
    )
    rows = (
        toxicity.fit(toxicity.refine_grades(examples_df, 3))
        .score(held_out_df)
        .collect()
    )
    assert np.mean([row.toxic for row in rows if row.label]) >= 0.6
    assert np.mean([row.toxic for row in rows if not row.label]) <= 0.02


def test_query_scores_every_document(spark, data_dir):
    rows = queries.toxicity_severity(spark, data_dir).collect()
    assert len(rows) == read_table(spark, data_dir, "documents").count()
    assert {row.severity_grade for row in rows} == {0, 1, 2, 3}
    assert all(
        row.toxic == (row.severity_grade > 0) and 0 <= row.expected_severity <= 3
        for row in rows
    )


def test_handles_edge_case_texts_duplicates_and_column_collisions(spark, graded):
    long_text = " qqex ".join([random_text(Random(3), 100)] * 500)
    docs_df = create_documents_df(spark, [*EDGE_CASE_TEXTS, long_text]).withColumn(
        "Toxic", F.lit("old")
    )
    rows = collect_sorted(graded[2].score(docs_df.union(docs_df)))
    assert rows[0::2] == rows[1::2]
    assert [row.toxic for row in rows[0::2]] == [False] * len(EDGE_CASE_TEXTS) + [True]
    assert [row.expected_severity for row in rows[:6]] == [0] * 6
    assert graded[2].score(docs_df.limit(0)).collect() == []


def test_handles_edge_case_labels_and_caps_training_examples(spark, graded):
    docs_df = create_df(
        spark,
        DOCUMENTS,
        [
            (1, "a", None),
            (1, "b", None),
            (2, "b", None),
            (3, None, None),
            (None, "c", None),
        ],
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (1, 2), (2, 1), (3, 0), (4, 1), (None, 1), (5, None)],
    )
    assert sorted(
        row.grade
        for row in toxicity.build_training_examples(docs_df, labels_df).collect()
    ) == [0, 2]
    empty_model = toxicity.fit(
        toxicity.refine_grades(
            toxicity.build_training_examples(docs_df, labels_df.limit(0)), 3
        )
    )
    assert not any(row.toxic for row in empty_model.score(docs_df).collect())
    capped_df = toxicity.build_training_examples(
        graded[0],
        create_df(spark, LABELS_SCHEMA, list(enumerate(graded[1]))),
        "grade",
        50,
    )
    assert capped_df.count() == 50
