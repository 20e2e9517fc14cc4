"""Ranked lexical search of a corpus for a table of queries, using integer BM25 scores.

The index is partitioned by document, so postings are never shuffled and very common terms cause
no task skew. A single scan materializes each document's length and query term frequencies, which
also provide the corpus statistics. Tasks then build and search impact lists for bounded-size shards
(:mod:`tideline.llm.impact_lists`), and only each task's top-k rows per query are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import (
    list_array,
    counts_to_offsets,
    segment_ids,
    iter_key_runs,
    clean_text,
    with_arrow_columns,
)
from tideline.llm.impact_lists import ImpactLists
from tideline.llm.ordering import with_exclusive_running_sum
from tideline.llm.words import WordSpans, between, is_letter
from tideline.operators.ranking import top_k
from tideline.runtime import checkpoint, column
from tideline.sinks.tables import materialize_to_scratch

BLOCK_BYTES = 2 << 20
SHARD_POSTINGS = 1 << 20

_QUERY_BYTES = 64
_NULL_SORT_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Bm25:
    """BM25 with k1 in hundredths and b in percent. Integer sums are order-independent, so ties are exact."""

    k1_hundredths: int = 80
    b_percent: int = 75

    def weights(self, doc_frequencies: np.ndarray, n_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency, in thousandths."""
        ratios = [
            (2 * n_docs + 2) / (2 * frequency + 1)
            for frequency in doc_frequencies.tolist()
        ]
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def length_norms(
        self, lengths: np.ndarray, n_docs: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length normalization factor, in percent. The intermediate product can exceed 64 bits."""
        norms = [
            100 - self.b_percent + self.b_percent * length * n_docs // total_length
            for length in lengths.tolist()
        ]
        return np.array(norms, np.int64)

    def impacts(self, term_frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency of each posting, in millionths."""
        return (
            10**10
            * term_frequencies
            // (10**4 * term_frequencies + self.k1_hundredths * norms)
        )


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    query_id: str = "item_id",
    block_bytes: int = BLOCK_BYTES,
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """Return the top ``k`` documents per query as the query id, 1-based ``rank``, ``doc_id`` and ``score``.

    Both tables need a ``text`` column. Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z
    lowercased. Terms are weighted by their frequency in the query. Only positive scores are returned, so null
    or empty texts and empty tables produce no rows. Ties are broken by ``doc_id``, with nulls last.

    Every row of ``docs`` counts as a document, including duplicates. Queries are deduplicated, and different
    texts with the same id, including null, are ranked separately. Other columns are ignored. Each text is
    tokenized in one piece, using about 20 times its size in memory. Queries are sent to tasks in blocks of at
    most ``block_bytes`` plus one query, and each block requires one scan of the corpus.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = docs.select(F.col("doc_id").cast("long"), clean_text("text").alias("text"))
    blocked_queries = _assign_query_offsets(queries, query_id).withColumn(
        "block", F.expr(f"query div {int(block_bytes)}")
    )
    block_ids = [
        row.block for row in blocked_queries.select("block").distinct().collect()
    ] or [0]
    ranked_dfs = [
        _search_query_block(
            texts,
            blocked_queries.filter(F.col("block") == block_id),
            k,
            scoring,
            shard_postings,
        )
        for block_id in block_ids
    ]
    return reduce(DataFrame.union, ranked_dfs).toDF(query_id, "rank", "doc_id", "score")


def _assign_query_offsets(queries: DataFrame, query_id: str) -> DataFrame:
    """Deduplicate the queries and add each one's cumulative byte offset as the unique key ``query``."""
    distinct_df = queries.select(
        column(query_id).alias("id"), clean_text("text").alias("text")
    ).distinct()
    sized_df = distinct_df.withColumn(
        "size", F.octet_length("text").cast("long") + _QUERY_BYTES
    )
    return checkpoint(
        with_exclusive_running_sum(sized_df, [], ["id", "text"], "size", "query")
    )


def _search_query_block(
    texts: DataFrame, queries: DataFrame, k: int, scoring: Bm25, shard_postings: int
) -> DataFrame:
    query_block = queries.select("query", "text").toArrow()
    query_texts = query_block["text"].combine_chunks()
    vocabulary = _tokenize_terms(query_texts).numbered()[1]
    count_terms = partial(_count_terms, vocabulary)
    term_counts_df = with_arrow_columns(
        texts,
        F.col("text"),
        count_terms,
        "length long, terms array<int>, counts array<int>",
    )
    postings = materialize_to_scratch(
        term_counts_df.drop("text").filter(F.col("length") > 0)
    )

    n_docs, total_length = postings.agg(F.count("*"), F.sum("length")).first()
    docs_per_term = (
        postings.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(len(vocabulary), np.int64)
    doc_frequencies[docs_per_term["term"].to_numpy()] = docs_per_term[
        "count"
    ].to_numpy()
    idf_weights = scoring.weights(doc_frequencies, n_docs)
    query_term_counts = count_terms(query_texts)
    term_ids = query_term_counts["terms"].values.to_numpy().astype(np.int64)
    searcher = _BlockSearcher(
        numbers=query_block["query"].to_numpy(),
        offsets=query_term_counts["terms"].offsets.to_numpy(),
        terms=term_ids,
        weights=idf_weights[term_ids] * query_term_counts["counts"].values.to_numpy(),
        n_terms=len(vocabulary),
        n_docs=n_docs,
        total_length=total_length,
        scoring=scoring,
        k=k,
        shard_postings=shard_postings,
    )
    candidates_df = postings.filter(F.size("terms") > 0).mapInArrow(
        searcher.best_of_task, "query long, doc_id long, score long"
    )
    ranked_df = top_k(
        candidates_df,
        ["query"],
        [F.desc("score"), F.asc_nulls_last("doc_id")],
        k,
        "rank",
    )
    return ranked_df.join(F.broadcast(queries.select("query", "id")), "query").select(
        "id", "rank", "doc_id", "score"
    )


def _tokenize_terms(texts: pa.Array) -> WordSpans:
    return WordSpans.of(
        texts, lambda data: is_letter(data) | between(data, "0", "9")
    ).lowered()


def _count_terms(vocabulary: pa.Array, texts: pa.Array) -> dict:
    """Return each text's ``length`` in terms, and the ids (``terms``) and ``counts`` of its in-vocabulary terms."""
    words = _tokenize_terms(texts)
    radix = len(vocabulary) + 1
    term_ids = (
        pc.index_in(words.as_array(), value_set=vocabulary).fill_null(-1).to_numpy()
    )
    keys, counts = np.unique(
        (segment_ids(words.counts) * radix + term_ids)[term_ids >= 0],
        return_counts=True,
    )
    terms_per_text = np.bincount(keys // radix, minlength=len(texts))
    return {
        "length": words.counts,
        "terms": list_array((keys % radix).astype(np.int32), terms_per_text),
        "counts": list_array(counts.astype(np.int32), terms_per_text),
    }


@dataclass(frozen=True)
class _BlockSearcher:
    """Searcher for one query block, holding its flattened terms and weights and the global corpus statistics."""

    numbers: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    n_terms: int
    n_docs: int
    total_length: int
    scoring: Bm25
    k: int
    shard_postings: int

    def best_of_task(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partition's top-k per query. Earlier shards raise the score threshold, so later searches stop sooner."""
        # Each row is (negated score, doc id, null flag), so an ascending sort gives the ranking.
        top_hits = [np.empty((0, 3), np.int64)] * len(self.numbers)
        for shard in self._shards(batches):
            impact_lists = self._index(shard)
            doc_ids = shard["doc_id"]
            sort_keys = np.column_stack(
                [
                    doc_ids.fill_null(_NULL_SORT_KEY),
                    doc_ids.is_null().to_numpy(zero_copy_only=False),
                ]
            )
            for query_index, hits in enumerate(top_hits):
                term_slice = slice(*self.offsets[query_index : query_index + 2])
                doc_indices, scores = impact_lists.search(
                    self.terms[term_slice],
                    self.weights[term_slice],
                    self.k,
                    -hits[:, 0],
                )
                meets_threshold = scores >= (-hits[-1, 0] if len(hits) == self.k else 1)
                candidates = np.concatenate(
                    [
                        hits,
                        np.column_stack(
                            [
                                -scores[meets_threshold],
                                sort_keys[doc_indices[meets_threshold]],
                            ]
                        ),
                    ]
                )
                top_hits[query_index] = candidates[
                    np.lexsort(candidates.T[::-1])[: self.k]
                ]
        if top_hits:
            negated_scores, doc_ids, is_null = np.concatenate(top_hits).T
            query_keys = np.repeat(self.numbers, [len(hits) for hits in top_hits])
            yield pa.record_batch(
                {
                    "query": query_keys,
                    "doc_id": pa.array(doc_ids, mask=is_null > 0),
                    "score": -negated_scores,
                }
            )

    def _shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, current_shard_id, n_postings = [], 0, 0
        for batch in batches:
            posting_offsets = n_postings + counts_to_offsets(
                pc.list_value_length(batch["terms"]).to_numpy()
            )
            shard_ids = posting_offsets[:-1] // self.shard_postings
            n_postings = posting_offsets[-1]
            for start, end in iter_key_runs(shard_ids):
                if shard_ids[start] != current_shard_id:
                    yield pa.concat_batches(buffer)
                    buffer, current_shard_id = [], shard_ids[start]
                buffer.append(batch[start:end])
        if buffer:
            yield pa.concat_batches(buffer)

    def _index(self, shard: pa.RecordBatch) -> ImpactLists:
        doc_indices = segment_ids(pc.list_value_length(shard["terms"]).to_numpy())
        norms = self.scoring.length_norms(
            shard["length"].to_numpy(), self.n_docs, self.total_length
        )
        impacts = self.scoring.impacts(
            shard["counts"].flatten().to_numpy().astype(np.int64), norms[doc_indices]
        )
        return ImpactLists(
            shard["terms"].flatten().to_numpy(),
            doc_indices,
            impacts,
            self.n_terms,
            len(shard),
        )
