from collections import Counter

import pytest

from tests.support.frames import create_df
from tideline.llm import sieve


@pytest.mark.parametrize(
    ("max_words", "most_strays"), [(sieve.MAX_WORDS, 0), (420, 300), (1, 18_000)]
)
def test_no_false_negatives_at_any_filter_saturation(spark, max_words, most_strays):
    df = spark.range(-10_000, 10_000)
    splits = sieve.split(df, df.filter("id % 10 = 0"), "id", max_words)
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(-10_000, 10_000))
    assert all(key % 10 for key in unmatched_ids)
    assert len(candidate_ids) - 2_000 <= most_strays


def test_handles_nulls_duplicates_mixed_integer_types_and_empty_keys(spark):
    df = create_df(
        spark, "id int, bits string", [(None, "a"), (1, "b"), (1, "b"), (2, None)]
    )
    keys_df = create_df(spark, "id long", [(None,), (1,), (1,)])
    candidates, unmatched = (
        Counter(map(tuple, split_df.collect()))
        for split_df in sieve.split(df, keys_df, "id")
    )
    assert (candidates, unmatched) == ({(None, "a"): 1, (1, "b"): 2}, {(2, None): 1})
    assert [
        split_df.count() for split_df in sieve.split(df, keys_df.limit(0), "id")
    ] == [0, 4]
