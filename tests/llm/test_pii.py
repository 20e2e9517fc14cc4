import hashlib
import re
from itertools import pairwise, product
from pydoc_data.topics import topics
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    random_text,
)
from tests.support.frames import create_df
from tideline.llm import crf, pii, pii_examples, queries
from tideline.llm.batches import read_table

# All names, numbers, addresses and credentials in this file are synthetic test data.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_base_spans(text):
    def is_valid(kind, match):
        digits = list(map(int, re.findall("[0-9]", match)))
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit(pii_examples.starter_table(spark))


def path_scores(scores, transitions):
    return {
        path: scores[range(len(path)), path].sum()
        + sum(transitions[state_pair] for state_pair in pairwise((0, *path, 0)))
        for path in product(range(len(transitions)), repeat=len(scores))
    }


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_decoding_finds_best_path(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([3, 1, 6, 2])
    scores = rng.normal(size=(12, 3)) * 3 + [seed / 4, 0, 0]
    transitions = rng.normal(size=(3, 3))
    sequence_paths = [
        path_scores(emissions, transitions)
        for emissions in np.split(scores, np.cumsum(lengths)[:-1])
    ]
    expected = [
        state
        for score_by_path in sequence_paths
        for state in max(score_by_path, key=score_by_path.get)
    ]
    assert crf.viterbi_decode(scores, lengths, transitions).tolist() == expected
    assert (
        crf.ChainModel(scores, transitions)
        .decode(np.arange(12)[None], lengths)
        .tolist()
        == expected
    )


def test_negative_log_likelihood_and_gradients():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 4])
    states = np.array([2, 0, 1, 1, 2])
    scores = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    loss, score_grad, transition_grad = crf.negative_log_likelihood(
        scores, states, lengths, transitions
    )
    sequences = [
        (path_scores(scores[segment], transitions), tuple(states[segment]))
        for segment in (slice(1), slice(1, 5))
    ]
    assert loss == pytest.approx(
        sum(
            np.logaddexp.reduce(list(paths.values())) - paths[true_path]
            for paths, true_path in sequences
        )
    )
    score_delta = rng.normal(size=(5, 3)) * 1e-6
    transition_delta = rng.normal(size=(3, 3)) * 1e-6
    perturbed_loss = crf.negative_log_likelihood(
        scores + score_delta, states, lengths, transitions + transition_delta
    )[0]
    assert perturbed_loss - loss == pytest.approx(
        (score_grad * score_delta).sum() + (transition_grad * transition_delta).sum(),
        rel=1e-3,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (é1",
                "@b.c",
                "25",
                ".256",
                ".0.1",
                "4111111111111111",
                "+49 301234",
            ]
        )
    )
)
def test_base_spans_match_reference_regexes(tagger, fragments):
    text = "".join(fragments)
    assert [
        span for span in tagger.spans(pa.array([text]))[0] if span[0] in PATTERNS
    ] == find_base_spans(text)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("Zoë said that Dr. Ada Quill will join us later.", "name", "Ada Quill"),
        ("Hello, my name is Émile Brandt and I like boats.", "name", "Émile Brandt"),
        ("We met Susan Okafor at the harbour.", "name", "Susan Okafor"),
        ("Then Tobias Lindqvist said that it was late.", "name", "Tobias Lindqvist"),
        ("I spoke to Ifeoma Adeyemi about it.", "name", "Ifeoma Adeyemi"),
        (
            "The parcel went to 221 Harbour Street last week.",
            "address",
            "221 Harbour Street",
        ),
        (
            'a line\nset token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" here',
            "secret",
            "9f8e7d6c5b4a39281706f5e4d3c2b1a0",
        ),
        ("log in with password=k3Jd92mZq1 today", "secret", "k3Jd92mZq1"),
        ("her number is 000-12-3456, she said", "id_number", "000-12-3456"),
        ("pay with 4111111111111111 12345 times", "card_number", "4111111111111111"),
        ("or ring (202) 555-0143 after noon", "local_phone", "(202) 555-0143"),
    ],
)
def test_tagger_detects_pii_beyond_base_patterns(tagger, text, kind, value):
    assert [
        (span_kind, text[start:end])
        for span_kind, start, end in tagger.spans(pa.array(["é", text]))[1]
    ] == [(kind, value)]


def test_accuracy_on_held_out_examples_and_clean_prose(tagger):
    rng = Random(99)
    texts, expected = zip(*[pii_examples.example(rng) for _ in range(1000)])
    # Card numbers matched by the regex keep the kind "card", so map it to the label used in the examples.
    label_by_kind = {"card": "card_number"} | {kind: kind for kind in tagger.kinds}
    predicted = [
        [
            (label_by_kind[kind], *offsets)
            for kind, *offsets in spans
            if kind in label_by_kind
        ]
        for spans in tagger.spans(pa.array(texts))
    ]
    assert (
        np.mean(
            [
                spans == expected_spans
                for spans, expected_spans in zip(predicted, expected)
            ]
        )
        > 0.97
    )
    clean_texts = [random_text(rng, 500) for _ in range(100)] + [
        "Licensed under the Apache License, Version 2.0, in 2004."
    ]
    assert not any(tagger.spans(pa.array(clean_texts)))


def test_low_false_positive_rate_on_technical_prose_and_code(tagger):
    texts = [*topics.values(), 'title = "Annual report"', "1 + 2"]
    false_positives = [
        [kind for kind, *_ in spans if kind not in PATTERNS]
        for spans in tagger.spans(pa.array(texts))
    ]
    assert sum(map(len, false_positives)) < sum(
        len(text.split()) for text in texts
    ) / 10_000 and false_positives[-2:] == [[], []]


def test_personal_data_query_matches_reference_spans(spark, data_dir):
    docs = collect_sorted(read_table(spark, data_dir, "documents"))
    for doc, row in zip(
        docs, collect_sorted(queries.personal_data(spark, data_dir)), strict=True
    ):
        spans = find_base_spans(doc.text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)


def test_redaction_handles_edge_cases_duplicates_and_column_name_collisions(
    spark, tagger
):
    pii_texts = [
        "é a@b.org, 10.0.0.1 and +4111 1111 1111 1111.",
        "4111111111111111@b.org",
    ] * 2
    clean_texts = [*EDGE_CASE_TEXTS, "1" * 200_000 + ".1.1.1 @", "word " * 100_000]
    docs = create_documents_df(spark, pii_texts + clean_texts).withColumn(
        "spans", F.lit("mine")
    )
    rows = collect_sorted(tagger.redact(docs))
    assert [row.text for row in rows] == [
        "é [EMAIL], [IP] and +[CARD].",
        "[EMAIL]",
    ] * 2 + clean_texts
    assert {row.spans for row in rows} == {"mine"}
    assert [len(row.spans) for row in collect_sorted(tagger.find(docs))] == [
        3,
        2,
        3,
        2,
    ] + [0] * len(clean_texts)
    assert tagger.find(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None), ("a b", [(None, 0, 1), ("name", None, 1), ("email", 0, 1)])]],
)
def test_fit_without_usable_labels_falls_back_to_base_patterns(spark, rows):
    untrained_tagger = pii.fit(
        create_df(spark, f"text string, spans {pii.SPANS_TYPE}", rows)
    )
    assert untrained_tagger.spans(pa.array(["Dr. Ada Quill, a@b.org", ""])) == [
        [("email", 15, 22)],
        [],
    ]
