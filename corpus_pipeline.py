"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and encode.

Each stage reads the full output of the previous one. All stages but the last preserve their input columns,
including extra ones. Each stage handles null texts and empty tables as documented by its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import bpe, mixing, near_duplicates, pii, pii_examples, quality
from tideline.llm.batches import read_table
from tideline.runtime import new_scratch_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by a weighted vote of the quality rules. Null, empty and very short texts are dropped."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (80% five-word shingle overlap) and deduplicate repeated rows."""
    return near_duplicates.deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = pii.fit(pii_examples.starter_table(spark)).redact(docs)
    return redacted_df.withColumns(
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times, keeping its id, to match the target source weights.

    A null source is treated as a separate source and a null text as zero words. All extra columns are preserved.
    """
    return mixing.replicate_rows(docs, mixing.sample_with_cyclic_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids packed as little-endian 32-bit integers, with checksums of the ids and decoded text.

    A null or empty text produces no ids. Columns other than ``doc_id``, ``source`` and ``text`` are ignored.
    """
    encoded_df = bpe.with_checksums(
        bpe.round_trip(docs.select("doc_id", "source", "text"))
    )
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source", "packed_ids"
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under ``output`` and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    output = output or new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
