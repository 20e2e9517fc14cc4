from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    random_text,
    run_sql,
    split_words,
)
from tests.support.compare import assert_rows_equal
from tests.support.frames import create_df
from tideline.llm import queries, sql
from tideline.llm.substrings import remove_duplicate_passages
from tideline.llm.windows import DocumentBlock


def brute_force_removal_masks(rows, window):
    """Yield a boolean mask for each row, marking the words that should be removed."""
    tokenized_docs = [
        (float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for doc_id, words in sorted(tokenized_docs):
        for start in range(len(words) - window + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if first_doc_by_window[tuple(words[start : start + window])] < doc_id:
                mask[start : start + window] = [True] * window
        yield mask


def assert_matches_brute_force(spark, rows, window, **options):
    df = create_df(
        spark,
        "doc_id long, text string, place int, n_words string, block int",
        numbered(rows),
    )
    deduplicated_df = remove_duplicate_passages(df.repartition(3), window, **options)
    for row, (_, text), mask in zip(
        collect_sorted(deduplicated_df, "place"),
        rows,
        brute_force_removal_masks(rows, window),
        strict=True,
    ):
        assert (row.text, row.n_words, row.n_removed) == (text, len(mask), sum(mask))
        assert [
            position for span in row.removed for position in range(*span)
        ] == np.flatnonzero(mask).tolist()
        assert split_words(row.kept_text) == [
            word for word, is_removed in zip(split_words(text), mask) if not is_removed
        ]
    return deduplicated_df


def numbered(rows):
    return [(*row, index) for index, row in enumerate(rows)]


def test_repeated_passages_matches_reference_sql(spark, data_dir):
    expected = run_sql(sql.REPEATED_PASSAGES, data_dir, "documents")
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)


def test_handles_injected_duplicates_and_edge_cases_across_blocks(spark):
    rng = Random(3)
    passages = [random_text(rng, size) for size in (12, 13, 14, 60)]
    texts = [
        f"{random_text(rng, 20)} {rng.choice(passages)} {random_text(rng, size)}"
        for size in range(120)
    ]
    long_text = random_text(rng, 60_000)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                texts[0],
                texts[1].upper(),
                "a " * 500,
                "a " * 13,
                long_text,
            ],
            start=-5,
        )
    )
    rows += (
        [(None, texts[2]), (None, random_text(rng, 30))] * 2
        + [(-99, texts[3])] * 2
        + [(999, long_text[1000:])]
    )
    assert_matches_brute_force(spark, rows, 13, block_bytes=30_000)


@pytest.mark.parametrize("window, first_length", [(1, 4), (5, 1), (9, 4)])
def test_small_vocabulary_matches_brute_force(spark, window, first_length):
    rng = Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 40))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(
        spark, rows, window, first_length=first_length, block_bytes=1500
    )


def test_skewed_id_is_spread_across_partitions(spark):
    text = random_text(Random(4), 40)
    deduplicated_df = assert_matches_brute_force(
        spark, [(1, text), *[(None, text)] * 600], 13, block_bytes=10_000
    )
    assert (
        max(
            row["count"]
            for row in deduplicated_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 300
    )


def test_preserves_whitespace_around_removed_passages(spark):
    texts = ["a b c", "  start\n\na b\tc\nmiddle  a b c ", "a b c"]
    rows = collect_sorted(
        remove_duplicate_passages(create_documents_df(spark, texts), window=3)
    )
    assert [row.kept_text for row in rows] == ["a b c", "  start\n\nmiddle  ", ""]
    assert [list(map(tuple, row.removed)) for row in rows] == [
        [],
        [(1, 4), (5, 8)],
        [(0, 3)],
    ]


@pytest.mark.parametrize("texts", [[], [None], ["too short"] * 2])
def test_removes_nothing_when_no_text_fills_a_window(spark, texts):
    assert [
        row.n_removed
        for row in remove_duplicate_passages(
            create_documents_df(spark, texts)
        ).collect()
    ] == [0] * len(texts)


def test_only_repeated_windows_are_extended():
    rng = Random(5)
    long_passage = random_text(rng, 20)
    short_passage = random_text(rng, 10)
    texts = [
        f"{random_text(rng, 200)} {long_passage} {random_text(rng, 50)} {short_passage}"
        for _ in range(2)
    ]
    block = DocumentBlock(np.arange(2), pa.array(texts), window=13, n_buckets=1)
    candidates = block.first_candidates(4)
    found_in_other_blocks = np.zeros(len(block.survey(candidates, 4).questions), bool)
    repeated = block.confirmed(candidates, 4, found_in_other_blocks)
    assert (candidates.sum(), repeated.sum(), block.extend(repeated, 4, 8).sum()) == (
        2 * 277,
        2 * (17 + 7),
        2 * 13,
    )


def test_all_levels_reuse_one_text_shuffle(spark, data_dir):
    result_df = queries.repeated_passages(spark, data_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        final_plan.count("FileScan parquet") == 1
        and final_plan.count("ReusedExchange") == 3
    )
