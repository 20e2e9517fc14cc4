import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import shingles, split_words
from tests.support.frames import create_df
from tideline.llm.batches import groups, slices, clean_text, with_arrow_columns
from tideline.llm.ordering import (
    range_partition_id,
    compute_range_boundaries,
    with_exclusive_running_sum,
)
from tideline.llm.words import WordSpans, distinct_per_text

TEXTS = st.lists(st.text("aAbé \n\t \x00", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
def test_words_are_dictionary_encoded_and_hashed_by_bytes(texts):
    words = WordSpans.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    word_ids, vocabulary = words.numbered()
    assert [word.decode() for word in vocabulary.take(word_ids).to_pylist()] == expected
    assert (
        len(set(words.hashes()))
        == len(set(zip(words.hashes(), expected)))
        == len(set(expected))
    )


@given(TEXTS, st.integers(1, 30))
def test_shingles_match_reference_implementation(texts, size):
    words = WordSpans.of(pa.array(texts)).lowered()
    expected = [shingles(text, size) for text in texts]
    shingle_ids = words.shingle_numbers(size, words.numbered()[0])
    assert distinct_per_text(shingle_ids, words.shingle_counts(size))[
        1
    ].tolist() == list(map(len, expected))
    assert (
        len(set(shingle_ids))
        == len(set(words.shingle_hashes(size)))
        == len(set().union(*expected))
    )


def test_slices_are_bounded_and_complete():
    texts = pa.array(["a" * 700] * 10 + ["b" * 9000, "", "c"])
    chunks = list(slices(texts, 2000))
    assert pa.concat_arrays(chunks) == texts
    assert max(map(len, chunks)) == 3


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_groups_are_never_split_across_chunks(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    chunks = [chunk["key"].to_pylist() for chunk in groups(iter(batches), "key")]
    assert sum(chunks, []) == sorted(keys)
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(keys))


def test_arrow_columns_overwrite_existing_columns_and_are_evaluated_once(spark):
    # The bytes are deliberately invalid UTF-8.
    df = spark.sql(
        "select cast(x'61ff' as string) as text, 1 as SIZE, 2 as `a.b`, 3 as twice, 4 as twice"
    )
    result_df = with_arrow_columns(
        df,
        clean_text("text"),
        lambda texts: {"size": list(map(len, texts.to_pylist()))},
        "size int",
    )
    assert [
        tuple(row)[1:] for row in result_df.drop("text").selectExpr("0", "*").collect()
    ] == [(2, 2, 3, 4)]
    assert (
        result_df.filter("size > 0")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_running_sum_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [("hot" if i % 3 else None, i, i % 7) for i in range(600)]
    df = create_df(spark, "key string, place int, value long", rows)
    result_df = with_exclusive_running_sum(df, ["key"], ["place"], "value", "sum")
    expected = [
        (key, position, value, sum(v for k, p, v in rows if k == key and p < position))
        for key, position, value in rows
    ]
    assert [tuple(row) for row in result_df.orderBy("place").collect()] == expected


def test_range_partitions_have_equal_weights(spark):
    boundaries = compute_range_boundaries(
        spark.range(0, 100, 2).withColumn("weight", F.lit(3)), "id", "weight", 30
    )
    assert boundaries == [0, 20, 40, 60, 80]
    keys = [-5, 0, 19, 20, 79, 80, 500, None]
    result_df = create_df(spark, "id long", [(key,) for key in keys]).select(
        "id", range_partition_id(F.col("id"), boundaries)
    )
    assert dict(result_df.collect()) == dict(zip(keys, [0, 0, 0, 1, 3, 4, 4, 4]))
    assert np.array_equal(
        compute_range_boundaries(
            spark.range(0).withColumn("weight", F.lit(1)), "id", "weight", 5
        ),
        [],
    )


def test_skewed_keys_span_multiple_partitions_in_digest_order(spark):
    key = F.when(F.col("id") < 200, F.col("id")).when(F.col("id") < 599, 50)
    df = spark.range(899).select(
        key.alias("key"), F.sha1(F.bin("id")).alias("digest"), F.lit(1).alias("one")
    )
    boundaries = compute_range_boundaries(df, "key", "one", 100)
    assert boundaries == [0, 50, 50, 50, 50, 51, 101, None, None, None]
    sorted_df = df.orderBy(F.asc_nulls_last("key"), "digest")
    partition_ids = [
        partition_id
        for (partition_id,) in sorted_df.select(
            range_partition_id(F.col("key"), boundaries, F.col("digest"))
        ).collect()
    ]
    assert (
        partition_ids == sorted(partition_ids)
        and len(set(partition_ids)) == 10
        and np.bincount(partition_ids).max() < 130
    )
