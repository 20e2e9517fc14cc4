"""Parquet storage for a tokenized corpus, using list columns and supporting document, token range and count-only reads.

A store is a directory with two tables. ``tokens`` has one row per document, sorted by id within and
across shards. ``shards`` records each shard's start offset in the global token stream. It is written
last, so its presence marks the store as complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers.models import Model

from tideline.llm import tokenizer
from tideline.llm.batches import bytes_of, list_array, counts_to_offsets, clean_text
from tideline.llm.ordering import range_partition_id, compute_range_boundaries
from tideline.runtime import broadcast_if_small

# Limits each task's sort and output file to about 1 GB, assuming documents of a few kilobytes.
MAX_SHARD_DOCUMENTS = 250_000

_TOKEN_ROW_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
_SHARD_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, shard_tokens long, shard_start long"


@dataclass(frozen=True)
class TokenStoreLayout:
    """Parquet encoding and layout settings for token ids.

    ``encoding`` is either "dictionary", whose bit width per id depends on the row group's vocabulary size, or
    "delta", whose pages can be read without a dictionary. The monotonically increasing metadata columns are always
    delta encoded. Every column has a page index, so a page is the smallest unit that a selective read decodes.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Parquet writer."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError('the encoding must be "dictionary" or "delta"')
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            # Min/max statistics on token ids are never used for filtering, and computing them adds per-token overhead.
            "parquet.column.statistics.enabled#ids.list.element": "false",
            "parquet.size.statistics.enabled": "false",
            "parquet.dictionary.page.size": str(8 << 20),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # Check page sizes often, because document lengths vary too much to extrapolate over many rows.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "32",
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    layout: TokenStoreLayout = TokenStoreLayout(),
    shards: int | None = None,
    shard_documents: int = MAX_SHARD_DOCUMENTS,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write a new store. Fails if the store already exists.

    A null or empty text is stored as just ``end_id``. Rows with duplicate ids are all kept, ordered by the
    SHA-1 of their text, and null ids sort last. Other columns are ignored, and empty input produces an empty store.
    Shard boundaries are computed from the ids alone, so the texts are read and shuffled only once. The shard count is
    ``shards``, defaulting to the session's shuffle partitions, and grows if needed to cap shards at ``shard_documents``.
    An id with more rows than fit in one shard, including null, is split across several shards.
    """
    hf_tokenizer, settings = tokenizer.load(tokenizer_file)
    encoder = tokenizer.Encoder(
        hf_tokenizer, settings, partial(_merge_with_model, hf_tokenizer.model)
    )
    spark, doc_id = docs.sparkSession, F.col("doc_id")
    texts_df = docs.select(doc_id.cast("long"), clean_text("text").alias("text"))
    docs_per_shard = math.ceil(
        texts_df.count()
        / (shards or int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    boundaries = compute_range_boundaries(
        texts_df.withColumn("one", F.lit(1)),
        "doc_id",
        "one",
        max(min(docs_per_shard, shard_documents), 1),
    )
    sharded_df = texts_df.withColumn(
        "shard", range_partition_id(doc_id, boundaries, F.sha1("text"))
    )
    partitioned_df = sharded_df.repartitionById(max(len(boundaries), 1), "shard")
    sorted_df = partitioned_df.sortWithinPartitions(
        doc_id.asc_nulls_last(), F.sha1("text"), "text"
    )
    tokens_df = sorted_df.mapInArrow(
        partial(_encode_shard, encoder, end_id), _TOKEN_ROW_SCHEMA
    ).withColumn("shard", F.spark_partition_id())
    tokens_df.write.options(**layout.options()).parquet(f"{path}/tokens")

    tokens_by_shard = _tokens(spark, path).groupBy("shard")
    shard_index_df = tokens_by_shard.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_docs"),
        F.sum("n_tokens").alias("shard_tokens"),
    )
    # An unpartitioned window is safe here because there is only one row per file.
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_index_df.withColumn("shard_start", shard_start).write.parquet(
        f"{path}/shards"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to skip row groups and pages, and ``ids`` is only read if selected.
    """
    return _add_global_offsets(_tokens(spark, path), _shards(spark, path))


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Like ``read_tokens``, but sliced to the token range [``start``, ``end``) and reading only the overlapping pages."""
    shards_df = _shards(spark, path)
    overlapping_shards_df = shards_df.filter(
        (F.col("shard_start") < end)
        & (F.col("shard_start") + F.col("shard_tokens") > start)
    )
    shard_bounds = overlapping_shards_df.agg(
        F.min("shard"), F.min("shard_start"), F.max("shard"), F.max("shard_start")
    ).first()
    first_shard, first_shard_start, last_shard, last_shard_start = (
        value or 0 for value in shard_bounds
    )
    tokens_df = _tokens(spark, path)
    shard = F.col("shard")
    offset = F.col("offset")
    (first_doc_offset,) = (
        tokens_df.filter((shard == first_shard) & (offset <= start - first_shard_start))
        .agg(F.max(offset))
        .first()
    )
    lower_bound_filter = (shard > first_shard) | (shard == first_shard) & (
        offset >= (first_doc_offset or 0)
    )
    upper_bound_filter = (shard < last_shard) | (shard == last_shard) & (
        offset < end - last_shard_start
    )
    slice_start = F.greatest("start", F.lit(start))
    slice_length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
    sliced_ids = F.slice(
        "ids", (slice_start - F.col("start") + 1).cast("int"), slice_length.cast("int")
    )
    overlapping_docs_df = _add_global_offsets(
        tokens_df.filter(lower_bound_filter & upper_bound_filter), shards_df
    ).filter(slice_length > 0)
    return overlapping_docs_df.select(
        "doc_id",
        slice_start.alias("start"),
        slice_length.alias("n_tokens"),
        sliced_ids.alias("ids"),
    )


def _tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_TOKEN_ROW_SCHEMA}, shard int").parquet(
        f"{path}/tokens"
    )


def _shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _add_global_offsets(tokens_df: DataFrame, shards_df: DataFrame) -> DataFrame:
    joined_df = tokens_df.join(
        broadcast_if_small(shards_df.select("shard", "shard_start")), "shard"
    )
    return joined_df.select(
        "doc_id",
        (F.col("shard_start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def _encode_shard(
    encoder: tokenizer.Encoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        doc_ids = batch["doc_id"]
        for encoded in encoder(batch["text"]):
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            counts = np.diff(offsets).astype(np.int64) + 1
            columns = [
                doc_ids[: len(counts)],
                tokens_written + counts_to_offsets(counts)[:-1],
                counts,
                list_array(token_ids, counts),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "offset", "n_tokens", "ids"]
            )
            doc_ids = doc_ids[len(counts) :]
            tokens_written = tokens_written + len(token_ids)


def _merge_with_model(model: Model, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges with the ``tokenizers`` model, which expects bytes mapped to the byte-level alphabet."""
    data, offsets = bytes_of(pieces)
    byte_level_text = (
        np.frombuffer(tokenizer.get_byte_level_alphabet().encode("utf-16-le"), "<u2")[
            data
        ]
        .tobytes()
        .decode("utf-16-le")
    )
    starts = offsets.tolist()
    tokens = [
        model.tokenize(byte_level_text[start:end])
        for start, end in zip(starts, starts[1:])
    ]
    token_ids = np.fromiter(
        map(attrgetter("id"), chain.from_iterable(tokens)), np.int32
    )
    return token_ids, np.fromiter(map(len, tokens), np.int64, len(tokens))
