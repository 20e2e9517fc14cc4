"""Entry points that each apply one operator to a full table in a data directory and return row-level results."""

from __future__ import annotations

import hashlib
import zlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import (
    bpe,
    extraction,
    mixing,
    near_duplicates,
    page_examples,
    pii,
    pii_examples,
    quality,
    search,
    substrings,
    token_store,
    toxicity,
    warc,
    whitening,
)
from tideline.llm.batches import (
    list_array,
    counts_to_offsets,
    read_table,
    with_arrow_columns,
)
from tideline.llm.fingerprints import Fingerprinter
from tideline.llm.minhash import SimilarityCriterion
from tideline.llm.words import WordSpans
from tideline.runtime import new_scratch_path


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix 1.5 times the corpus size."""
    sampled_df = mixing.sample_with_cyclic_weights(
        read_table(spark, data_dir, "documents")
    )
    exploded_df = sampled_df.withColumn(
        "row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_rows") - 1))
    )
    copies = mixing.copies_per_row(F.col("copies"), F.col("n_rows"), F.col("row"))
    sampled_words = (F.col("size") * copies).alias("taken")
    return exploded_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str, levels: int = 3) -> DataFrame:
    """Train on the labelled documents, then predict each document's toxicity and severity from 0 to ``levels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    training_df = toxicity.build_training_examples(
        docs, read_table(spark, data_dir, "labels"), grade="toxic"
    )
    return (
        toxicity.fit(toxicity.refine_grades(training_df, levels))
        .score(docs)
        .drop("text")
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    extractor = extraction.fit(page_examples.generate_training_data(spark))
    extracted_df = extractor.extract(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    round_trip_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    return bpe.with_checksums(round_trip_df).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte fingerprint per document for estimating pairwise similarity."""
    return (
        Fingerprinter()
        .add(read_table(spark, data_dir, "documents"))
        .select("doc_id", "fingerprint")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = quality.score_documents(quality.with_quality_signals(docs).drop("text"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, with counts and a checksum for the fixed-format PII types."""
    detected_df = pii.fit(pii_examples.starter_table(spark)).find(
        read_table(spark, data_dir, "documents")
    )

    def filter_spans(*kinds: str):
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    count_columns = [
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in pii.BASE_KINDS
    ]
    checksum = F.sha2(pii.format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias(
        "base_sha256"
    )
    return detected_df.select(
        "doc_id",
        *count_columns,
        checksum,
        pii.format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share at least 85% of their three-word shingles."""
    return near_duplicates.group(
        read_table(spark, data_dir, "documents"),
        SimilarityCriterion(shingle_words=3, threshold=0.85),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return the record metadata."""
    output = output or new_scratch_path(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), output)
    records_df = warc.read_warc(spark, output)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    output = output or new_scratch_path(spark)
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"), output, end_id, tokenizer_file
    )
    return with_arrow_columns(
        token_store.read_tokens(spark, output),
        F.col("ids"),
        _token_id_checksums,
        "ids_crc32 long",
    ).drop("ids")


def benchmark_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item, ranked by BM25."""
    return search.search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        k,
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Project each valid embedding onto the leading principal components, scaled to unit variance."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    whitener = whitening.fit(embeddings, components)
    exploded_df = whitener.transform(embeddings).select(
        "vec_id", "deviation", F.posexplode("whitened")
    )
    return exploded_df.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(whitener.centring.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(whitener.explained).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(whitener.identity_error).alias("identity_error"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = substrings.WINDOW_WORDS
) -> DataFrame:
    """Remove passages found in earlier documents, and return word counts and a checksum of the remaining words."""
    deduplicated_df = substrings.remove_duplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window
    )
    checksummed_df = with_arrow_columns(
        deduplicated_df, F.col("kept_text"), _kept_text_checksums, "kept_sha256 string"
    )
    return checksummed_df.select("doc_id", "n_words", "n_removed", "kept_sha256")


def _kept_text_checksums(texts: pa.Array) -> dict:
    words = WordSpans.of(texts)
    normalized_texts = pc.binary_join(list_array(words.as_array(), words.counts), b" ")
    return {
        "kept_sha256": [
            hashlib.sha256(text.as_buffer()).hexdigest() for text in normalized_texts
        ]
    }


def _token_id_checksums(lists: pa.ListArray) -> dict:
    token_ids = lists.flatten().to_numpy().astype("<u4")
    offsets = counts_to_offsets(pc.list_value_length(lists).to_numpy())
    return {
        "ids_crc32": [
            zlib.crc32(token_ids[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
    }
