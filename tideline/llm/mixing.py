"""Mix data sources to target weights using systematic sampling (Madow, 1949)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import clean_text, temp_column_name
from tideline.llm.ordering import with_exclusive_running_sum
from tideline.llm.words import WORD_PATTERN
from tideline.operators.ranking import with_group_index
from tideline.runtime import checkpoint, collect_bounded

MAX_SOURCES = 1_000_000

Source = str | None

# Copy counts use exact decimals so that sums do not depend on the order of addition.
_COPIES = "decimal(18,12)"
_UNIT_COPIES = "decimal(25,12)"
_STEPS = 10**12


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a checkpointed DataFrame of ``doc_id``, ``source``, ``size`` in words, a ``unit`` hash and ``n_rows``.

    A null text has size 0, and a null source is treated as its own source. Rows with the same id,
    source and text form one sampling unit of ``n_rows`` rows.
    """
    word_count = F.regexp_count(clean_text("text"), F.lit(WORD_PATTERN)).cast("long")
    rows = docs.select(
        "doc_id",
        _source().alias("source"),
        word_count.alias("size"),
        _unit_hash().alias("unit"),
    )
    return checkpoint(rows.groupBy(*rows.columns).agg(F.count("*").alias("n_rows")))


def collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Collect the word count of each source. Raises if there are more than ``MAX_SOURCES`` sources."""
    totals = doc_sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")))
    return dict(collect_bounded(totals, MAX_SOURCES, "sources"))


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: float,
) -> dict[Source, float]:
    """Allocate a word budget by weight, capping each source at ``max_repeats`` times its size.

    The excess from capped sources is redistributed, and a source without a weight gets nothing.
    If every source reaches its cap, part of the budget is left unallocated.
    """
    if budget < 0 or max_repeats < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the budget, the limit and the weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_budget * active_weights[source] / remaining_weight,
            Fraction(max_repeats) * sizes[source],
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def sample_copy_counts(
    doc_sizes: DataFrame,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the total number of copies sampled across each unit's rows.

    A document's expected copy count is target / size of its source. These counts are accumulated within
    the source from one random offset, and a document is sampled once for each integer that its interval
    crosses, so it gets its expected count rounded up or down. Documents are ordered by size, with ties
    broken by a hash, so a source deviates from its target by less than the size of its largest document.
    """
    source_targets = pa.table(
        {
            "_source": pa.array(list(sizes), pa.string()),
            "source_size": pa.array(list(sizes.values()), pa.int64()),
            "target": pa.array([targets[source] for source in sizes], pa.float64()),
        }
    )
    source_targets = F.broadcast(doc_sizes.sparkSession.createDataFrame(source_targets))
    rate = F.zeroifnull(F.try_divide("target", "source_size")).cast(_COPIES)
    with_expected = doc_sizes.join(
        source_targets, F.col("source").eqNullSafe(F.col("_source"))
    ).withColumns(
        {
            "_expected": (rate * F.col("n_rows").cast("decimal(14,0)")).cast(
                _UNIT_COPIES
            ),
            "_shuffled": F.xxhash64(F.lit(seed), "unit"),
        }
    )
    cumulative = with_exclusive_running_sum(
        with_expected,
        ["source"],
        ["size", "_shuffled", "doc_id"],
        "_expected",
        "_before",
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), _STEPS).cast("decimal(12,0)") / _STEPS
    )
    start = F.col("_before").cast("decimal(30,12)") + offset.cast(_COPIES)
    copies = (F.floor(start + F.col("_expected")) - F.floor(start)).cast("long")
    return cumulative.select(
        *doc_sizes.columns, "source_size", "target", copies.alias("copies")
    )


def sample_with_cyclic_weights(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2.0,
) -> DataFrame:
    """Run ``sample_copy_counts`` with ``weights`` assigned round-robin to sources in code point order, nulls last."""
    doc_sizes = compute_document_sizes(docs)
    sizes = collect_source_sizes(doc_sizes)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_budget(
        sizes,
        dict(zip(sorted_sources, cycle(weights))),
        share * sum(sizes.values()),
        max_repeats,
    )
    return sample_copy_counts(doc_sizes, sizes, targets)


def copies_per_row(copies: Column, n_rows: Column, row_index: Column) -> Column:
    """Split a unit's copies evenly across its rows, and return the count for the zero-based ``row_index``."""
    return F.call_function("div", copies + row_index, n_rows)


def replicate_rows(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` as many times as it was sampled, preserving all columns.

    Matching is null-safe, helper columns cannot collide with input columns, and duplicate rows split
    their unit's copies.
    """
    doc_id, unit, copies, n_rows, row_index = (temp_column_name() for _ in range(5))
    sampled = copy_counts.filter(F.col("copies") > 0).select(
        "doc_id", "unit", "copies", "n_rows"
    )
    sampled = checkpoint(sampled.toDF(doc_id, unit, copies, n_rows))
    is_divisible = F.col(copies) % F.col(n_rows) == 0

    def join_docs(units: DataFrame) -> DataFrame:
        return docs.join(
            units,
            [F.col("doc_id").eqNullSafe(F.col(doc_id)), _unit_hash() == F.col(unit)],
        )

    indexed = join_docs(sampled.filter(is_divisible)).withColumn(row_index, F.lit(0))
    if not sampled.filter(~is_divisible).isEmpty():
        # Duplicate rows differ only by their generated ids, which are stable only after a checkpoint.
        with_ids = checkpoint(
            join_docs(sampled.filter(~is_divisible)).select(
                unit, F.struct("*"), F.monotonically_increasing_id()
            )
        )
        uneven = with_group_index(
            with_ids.toDF("unit", "row", "place"), ["unit"], ["place"], "number"
        )
        indexed = indexed.union(uneven.select("row.*", "number"))
    n_repeats = copies_per_row(F.col(copies), F.col(n_rows), F.col(row_index)).cast(
        "int"
    )
    return indexed.withColumn(
        row_index, F.explode(F.array_repeat(F.lit(0), n_repeats))
    ).drop(doc_id, unit, copies, n_rows, row_index)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that per-source word counts follow ``weights`` and sum to ``share`` of all input words.

    Empty input produces no rows, and neither does a source without words. The result is deterministic
    for a given input and seed, regardless of partitioning.
    """
    doc_sizes = compute_document_sizes(docs)
    sizes = collect_source_sizes(doc_sizes)
    targets = allocate_budget(sizes, weights, share * sum(sizes.values()), max_repeats)
    return replicate_rows(docs, sample_copy_counts(doc_sizes, sizes, targets, seed))


def _source() -> Column:
    return F.make_valid_utf8(F.col("source").cast("string"))


def _unit_hash() -> Column:
    return F.xxhash64("doc_id", _source().isNull(), _source(), clean_text("text"))
