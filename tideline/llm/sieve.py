"""A blocked Bloom filter, stored as a small table, for filtering out non-matching rows before a shuffle join.

All bits for a key fall in one 64-bit word (Putze, Sanders and Singler, 2007), so the filter can be
built with a grouped aggregation and probed with a broadcast join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import temp_column_name
from tideline.runtime import column

# Caps the broadcast at 32 MB of values. With 10 million keys, the false positive rate is about 1%.
MAX_WORDS = 1 << 21

_BITS_PER_KEY = 4


def split(
    df: DataFrame, keys: DataFrame, on: str, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer column ``on`` may be in ``keys`` and rows where it definitely is not.

    ``df`` is not shuffled, and each row appears unchanged in exactly one output. Null is treated as a regular
    key. The false positive rate grows with the number of keys, so the first output still needs an exact
    check. ``keys`` should be materialized, because both outputs read it.
    """
    word_index_col = temp_column_name()
    bitmask_col = temp_column_name()
    key_hash = F.xxhash64(column(on).cast("long"))
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % max_words
    bit_positions = [
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    one = F.lit(1).cast("long")
    key_mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, position) for position in bit_positions],
    )

    bloom_df = keys.groupBy(word_index.alias(word_index_col)).agg(
        F.bit_or(key_mask).alias(bitmask_col)
    )
    might_contain = (word_index == F.col(word_index_col)) & (
        F.col(bitmask_col).bitwiseAND(key_mask) == key_mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi"), df.join(
        F.broadcast(bloom_df), might_contain, "left_anti"
    )
