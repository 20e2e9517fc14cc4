"""Substring deduplication: remove passages that appear in an earlier document, using level-wise n-gram doubling.

An n-gram can be a duplicate only if all shorter n-grams within it are. The first level therefore finds
short n-grams that occur in at least two documents. Only those are extended to twice the length, until
a block has no candidates left or they reach the full window length.

Documents are partitioned into blocks by a single shuffle, which every level reuses. Between levels, blocks
send packed hashes to buckets as lookup requests and receive bitmaps in response (:mod:`tideline.llm.windows`).
Blocks and buckets are bounded in size, and their number scales with the corpus. Every stage is a deterministic
function of the shuffled rows, so Spark can recompute partitions after an executor is lost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.llm import windows
from tideline.llm.batches import (
    binary_array,
    bytes_of,
    list_array,
    counts_to_offsets,
    ranges,
    clean_text,
    temp_column_name,
)
from tideline.llm.words import sum_per_text
from tideline.runtime import checkpoint, column, columns_except

WINDOW_WORDS = 13
INITIAL_NGRAM_LENGTH = 4
"""Nearly all shorter n-grams repeat in a large corpus, so checking them would cost a shuffle and prune nothing."""

BLOCK_BYTES = 6 << 20

_ROW_BYTES = 64
_BLOCKS_PER_TASK = 4
_RESULT_SCHEMA = "kept_text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>"
_MESSAGE_SCHEMA = "block long, bucket long, size long, data binary"


def remove_duplicate_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    first_length: int = INITIAL_NGRAM_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, using a hash of over 96 bits per
    n-gram. All n-grams are matched against the original input. Adds ``n_words``, ``n_removed``, the ``removed``
    spans as half-open word index ranges [``start``, ``end``), and ``kept_text``: the text without the removed
    words and their trailing whitespace.

    All rows and other columns are preserved; existing columns with the output names are replaced. Null text is
    treated as empty. Rows with the same id, including duplicate rows, are not deduplicated against each other,
    and a null id is treated as the largest. Empty input produces empty output. Each text is processed in one
    piece, using about 30 times its size in memory.
    """
    if min(first_length, window) < 1:
        raise ValueError("windows must have at least one word")
    ngram_lengths = [min(first_length, window)]
    while ngram_lengths[-1] < window:
        ngram_lengths.append(min(2 * ngram_lengths[-1], window))
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    blocks, stages = _partition_into_blocks(
        docs.select(*columns_except(docs, *result_schema.names)),
        id_column,
        window,
        block_bytes,
    )

    def resolve_requests(requests_df: DataFrame, length: int) -> GroupedData:
        buckets = requests_df.repartition(stages.n_tasks, "bucket").groupBy("bucket")
        responses_df = buckets.applyInArrow(
            lambda messages: stages.answer(messages, length), _MESSAGE_SCHEMA
        )
        return responses_df.repartition(stages.n_tasks, "block").groupBy("block")

    def build_next_requests(
        responses: GroupedData, length: int, next_length: int
    ) -> DataFrame:
        return blocks.cogroup(responses).applyInArrow(
            lambda rows, messages: stages.ask(rows, next_length, messages, length),
            _MESSAGE_SCHEMA,
        )

    responses = resolve_requests(
        blocks.applyInArrow(
            lambda rows: stages.ask(rows, ngram_lengths[0]), _MESSAGE_SCHEMA
        ),
        ngram_lengths[0],
    )
    for length, next_length in zip(ngram_lengths, ngram_lengths[1:]):
        responses = resolve_requests(
            build_next_requests(responses, length, next_length), next_length
        )
    output_fields = [
        field for field in docs.schema if field.name not in result_schema.names
    ] + result_schema.fields
    return blocks.cogroup(responses).applyInArrow(
        lambda rows, messages: stages.remove(rows, messages), StructType(output_fields)
    )


def _partition_into_blocks(
    docs: DataFrame, id_column: str, window: int, block_bytes: int
) -> tuple[GroupedData, _DedupStages]:
    """Hash-partition the rows by id into blocks of about ``block_bytes``."""
    key_col = temp_column_name()
    block_col = temp_column_name()
    valid_text = F.when(F.col("text").isNotNull(), clean_text("text")).cast(
        docs.schema["text"].dataType
    )
    null_sort_key = F.lit(np.iinfo(np.int64).max)
    keyed_df = docs.withColumns(
        {
            key_col: F.coalesce(column(id_column).cast("long"), null_sort_key),
            "text": valid_text,
        }
    )
    row_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES
    id_stats_df = docs.groupBy(column(id_column).alias("id")).agg(
        F.sum(row_bytes).alias("size"), F.count("*").alias("rows")
    )
    total_bytes, max_duplicate_id_bytes = id_stats_df.agg(
        F.sum("size"), F.max(F.when(F.col("rows") > 1, F.col("size")))
    ).first()
    n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    if (max_duplicate_id_bytes or 0) > block_bytes:
        # The ids are skewed, so hash the row position instead. Positions are only stable once checkpointed.
        blocked_df = checkpoint(
            keyed_df.withColumn(
                block_col, F.pmod(F.xxhash64(F.monotonically_increasing_id()), n_blocks)
            )
        )
    else:
        blocked_df = keyed_df.withColumn(
            block_col, F.pmod(F.xxhash64(key_col), n_blocks)
        )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_blocks, parallelism), math.ceil(n_blocks / _BLOCKS_PER_TASK))
    return blocked_df.repartition(n_tasks, block_col).groupBy(block_col), _DedupStages(
        key_col, block_col, window, n_blocks, n_tasks
    )


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side stages that process a block's ``rows`` and ``responses``, or a bucket's messages.

    Along with its lookup requests, each block sends itself its candidate mask via a dedicated negative bucket id.
    """

    key: str
    block: str
    window: int
    n_buckets: int
    n_tasks: int

    def ask(
        self,
        rows: pa.Table,
        length: int,
        responses: pa.Table | None = None,
        prev_length: int = 0,
    ) -> pa.Table:
        """Build lookup requests for a block's candidate n-grams of ``length``, given the responses for ``prev_length``."""
        if responses is not None and not len(responses):
            return responses
        rows, block = self._open(rows)
        if responses is None:
            candidates = block.first_candidates(length)
        else:
            candidates = block.extend(
                self._confirmed(block, responses, prev_length), prev_length, length
            )
        if not candidates.any():
            return _build_message_table([], [], [], [])
        lookups = block.survey(candidates, length)
        block_id = rows[self.block][0].as_py()
        buckets, sizes = np.unique(lookups.buckets, return_counts=True)
        payloads = binary_array(
            lookups.questions.view(np.uint8),
            counts_to_offsets(sizes) * lookups.questions.itemsize,
        )
        mask_message = _build_message_table(
            [block_id],
            [-1 - block_id],
            [len(candidates)],
            [np.packbits(candidates).tobytes()],
        )
        return pa.concat_tables(
            [
                mask_message,
                _build_message_table(
                    np.full(len(buckets), block_id), buckets, sizes, payloads
                ),
            ]
        )

    def answer(self, messages: pa.Table, length: int) -> pa.Table:
        """Replace each lookup request in a bucket's messages with a one-bit response."""
        if messages["bucket"][0].as_py() < 0:
            return messages
        lookup_dtype = (
            windows.FULL_LOOKUP_DTYPE
            if length == self.window
            else windows.SHORT_LOOKUP_DTYPE
        )
        sizes = messages["size"].to_numpy()
        offsets = counts_to_offsets((sizes + 7) // 8)
        bits = np.zeros(8 * offsets[-1], bool)
        bits[ranges(8 * offsets[:-1], sizes)] = windows.answer(
            _get_message_payloads(messages)[0].view(lookup_dtype)
        )
        return _build_message_table(
            messages["block"],
            messages["bucket"],
            sizes,
            binary_array(np.packbits(bits), offsets),
        )

    def remove(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Return the block's rows with the output columns of :func:`remove_duplicate_passages` added."""
        rows, block = self._open(rows)
        words = block.words
        word_offsets = counts_to_offsets(block.counts)
        is_removed = windows.build_coverage_mask(
            self._confirmed(block, responses, self.window), self.window
        )
        continues_span = np.concatenate(
            [[False], is_removed[1:] & is_removed[:-1], [False]]
        )[: len(is_removed) + 1]
        continues_span[word_offsets] = False
        starts = np.flatnonzero(is_removed & ~continues_span[:-1])
        ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
        doc_indices = np.searchsorted(word_offsets, starts, "right") - 1
        relative_bounds = [
            (bounds - word_offsets[doc_indices]).astype(np.int32)
            for bounds in (starts, ends)
        ]
        removed_spans = list_array(
            pa.StructArray.from_arrays(relative_bounds, ["start", "end"]),
            np.bincount(doc_indices, minlength=len(rows)),
        )

        text_ends = words.text_offsets[1:] - 1
        span_byte_starts = words.starts[starts]
        span_byte_sizes = (
            np.minimum(
                np.append(words.starts, len(words.data))[ends], text_ends[doc_indices]
            )
            - span_byte_starts
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[text_ends] = keep_mask[ranges(span_byte_starts, span_byte_sizes)] = (
            False
        )
        kept_sizes = (
            np.diff(words.text_offsets)
            - 1
            - sum_per_text(
                span_byte_sizes, np.bincount(doc_indices, minlength=len(rows))
            )
        )
        kept_texts = binary_array(
            words.data[keep_mask], counts_to_offsets(kept_sizes)
        ).cast(pa.string())

        n_removed = sum_per_text(is_removed, block.counts)
        rows = rows.drop_columns([self.key, self.block])
        result_columns = {
            "kept_text": kept_texts,
            "n_words": block.counts,
            "n_removed": n_removed,
            "removed": removed_spans,
        }
        return pa.table(
            [*rows.columns, *result_columns.values()],
            [*rows.column_names, *result_columns],
        )

    def _open(self, rows: pa.Table) -> tuple[pa.Table, windows.DocumentBlock]:
        """Sort the rows and build their block. Input order is arbitrary, but candidate masks need the same order at every level."""
        rows = rows.take(
            pc.sort_indices(rows, [(self.key, "ascending"), ("text", "ascending")])
        )
        texts = rows["text"].combine_chunks().fill_null("")
        return rows, windows.DocumentBlock(
            rows[self.key].to_numpy(), texts, self.window, self.n_buckets
        )

    def _confirmed(
        self, block: windows.DocumentBlock, responses: pa.Table, length: int
    ) -> np.ndarray:
        if not len(responses):
            return np.zeros(block.counts.sum(), bool)
        responses = responses.sort_by("bucket")
        (data, offsets), sizes = (
            _get_message_payloads(responses),
            responses["size"].to_numpy(),
        )
        bits = np.unpackbits(data)[ranges(8 * offsets[:-1], sizes)].view(bool)
        return block.confirmed(bits[: sizes[0]], length, bits[sizes[0] :])


def _get_message_payloads(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return bytes_of(messages["data"].combine_chunks())


def _build_message_table(*columns) -> pa.Table:
    column_types = {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "size": pa.int64(),
        "data": pa.binary(),
    }
    return pa.table(dict(zip(column_types, columns))).cast(pa.schema(column_types))
