"""Quality filtering with weak supervision: rules vote on documents, and their accuracies are learned without labels.

The label model follows Dawid and Skene (1979), treating each rule as an annotator. It allows several latent classes
of bad document, each failing different rules. A single bad class would fit only the most common defect, and documents
with other defects would be classified as good.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm import sieve
from tideline.llm.batches import (
    counts_to_offsets,
    segment_ids,
    ranges,
    clean_text,
    with_arrow_columns,
)
from tideline.llm.words import (
    WordSpans,
    between,
    distinct_per_text,
    is_letter,
    is_solid,
    factorize_keys,
    is_code_point_start,
    sum_per_text,
)
from tideline.runtime import checkpoint, collect_bounded

MAX_VOTE_PATTERNS = 3**12
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of three words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_letters": "ASCII letters, and code points beyond ASCII",
    "n_capitals": "characters from A to Z",
    "n_stops": "characters among .!?",
    "n_letterless_words": "words without a letter",
    "n_distinct_words": "different words",
    "n_top_word": "uses of the most frequent word",
}

# Priors for a rule's accuracy on bad and on good documents and for the share of good documents,
# each weighted by a pseudo-count of _PRIOR_DOCUMENTS. A rule detects only one type of defect,
# so it passes most bad documents.
_PRIOR_ON_BAD = 0.4
_PRIOR_ON_GOOD = 0.98
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_DOCUMENTS = 20
_MAX_DEFECTS, _TOLERANCE = 12, 1e-10


def vote(good: Column, bad: Column) -> Column:
    """Build a rule that votes -1 if ``bad`` is true, otherwise 1 if ``good`` is true, otherwise 0 (abstain)."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def standard_rules() -> dict[str, Column]:
    """Return the default rules over ``SIGNALS``, suitable for prose in any language with space-delimited words."""
    symbol_ratio = F.try_divide("n_symbols", "n_words")
    repeat_ratio = F.try_divide("n_repeat_words", "n_words")
    letter_ratio = F.try_divide("n_letters", "word_chars")
    capital_ratio = F.try_divide("n_capitals", "n_letters")
    letterless_ratio = F.try_divide("n_letterless_words", "n_words")
    top_word_ratio = F.try_divide("n_top_word", "n_words")
    mean_word_length = F.try_divide("word_chars", "n_words")
    sentence_end_ratio = F.try_divide("n_stops", "n_words")
    dup_line_ratio = F.try_divide("n_dup_lines", "n_lines")
    lexical_diversity = F.try_divide(F.log("n_distinct_words"), F.log("n_words"))
    return {
        "few_symbols": vote(symbol_ratio <= 0.03, symbol_ratio > 0.15),
        "mostly_letters": vote(letter_ratio >= 0.92, letter_ratio < 0.75),
        "few_capitals": vote(capital_ratio <= 0.15, capital_ratio > 0.5),
        "words_have_letters": vote(letterless_ratio <= 0.1, letterless_ratio > 0.25),
        "usual_word_length": vote(
            mean_word_length.between(4, 6.5), ~mean_word_length.between(2.5, 12)
        ),
        "has_sentences": vote(
            sentence_end_ratio.between(0.02, 0.25),
            ~sentence_end_ratio.between(0.002, 0.6),
        ),
        "lines_differ": vote(
            (dup_line_ratio <= 0.1) & (F.col("n_lines") > 2), dup_line_ratio > 0.4
        ),
        "phrases_differ": vote(repeat_ratio <= 0.2, repeat_ratio > 0.5),
        "varied_vocabulary": vote(lexical_diversity >= 0.85, lexical_diversity < 0.7),
        "no_dominant_word": vote(top_word_ratio <= 0.12, top_word_ratio > 0.25),
    }


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model with class proportions (``shares``) and per-class rule failure rates (``fails``).

    Class 0 represents good documents, and each remaining class represents one type of bad document.
    """

    rules: Sequence[str]
    shares: np.ndarray
    fails: np.ndarray

    @property
    def good_share(self) -> float:
        """The estimated proportion of good documents."""
        return float(self.shares[0])

    @property
    def accuracies(self) -> dict[str, tuple[float, float]]:
        """The estimated accuracy of each rule, as (accuracy on bad documents, accuracy on good documents)."""
        accuracy_on_bad = np.average(self.fails[1:], axis=0, weights=self.shares[1:])
        return dict(
            zip(self.rules, zip(accuracy_on_bad.tolist(), (1 - self.fails[0]).tolist()))
        )

    def posterior(self, rules: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a document is good, given the votes. Abstentions are ignored."""
        likelihoods = np.stack([self.fails, np.ones_like(self.fails), 1 - self.fails])
        joint = _array_literal(self.shares)
        for i, name in enumerate(self.rules):
            joint = F.zip_with(
                joint,
                F.get(_array_literal(likelihoods[:, :, i]), rules[name] + 1),
                lambda a, b: a * b,
            )
        return F.transform(
            F.array(joint),
            lambda p: p[0] / F.aggregate(p, F.lit(0.0), lambda acc, x: acc + x),
        )[0]


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns, computed over the full text. All are 0 for null, empty or blank text."""
    return with_arrow_columns(
        docs,
        clean_text("text"),
        _compute_signals,
        ", ".join(f"{name} long" for name in SIGNALS),
    )


def fit(signals_df: DataFrame, rules: Mapping[str, Column]) -> LabelModel:
    """Estimate rule accuracies by expectation-maximisation (EM) over the votes on all documents.

    Documents with identical votes are interchangeable, so a single aggregation counts each vote pattern
    and EM runs on those counts. There are at most 3 ** len(rules) patterns. A second initialisation adds a
    bad class for each common set of rules that fail together, and is selected if it has the better BIC.
    """
    pattern_counts_df = signals_df.groupBy(
        *[rule.alias(f"_{i}") for i, rule in enumerate(rules.values())]
    ).count()
    rows = sorted(
        collect_bounded(pattern_counts_df, MAX_VOTE_PATTERNS, "patterns of votes")
    )
    pattern_matrix = np.array(rows, float).reshape(-1, len(rules) + 1)
    votes = pattern_matrix[:, :-1]
    counts = pattern_matrix[:, -1]
    co_failure_counts = Counter()
    for failed, count in zip(votes < 0, counts):
        co_failure_counts[tuple(failed)] += count * (failed.sum() > 1)
    base_priors = [
        np.full(len(rules), 1 - _PRIOR_ON_GOOD),
        np.full(len(rules), _PRIOR_ON_BAD),
    ]
    defect_priors = [
        np.where(failed, 0.9, 0.1)
        for failed, _ in (+co_failure_counts).most_common(_MAX_DEFECTS)
    ]
    candidates = [
        _fit_em(votes, counts, np.array(priors))
        for priors in (base_priors, base_priors + defect_priors)
    ]
    _, shares, fail_rates = max(candidates, key=lambda candidate: candidate[0])
    return LabelModel(list(rules), shares, fail_rates)


def _fit_em(
    votes: np.ndarray, counts: np.ndarray, prior_fail_rates: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run EM from the prior failure rates. Return the BIC-penalised log-likelihood, class shares and failure rates."""
    passed = votes > 0
    failed = votes < 0
    n_bad_classes = len(prior_fail_rates) - 1
    prior_shares = np.array(
        [_PRIOR_GOOD_SHARE, *[(1 - _PRIOR_GOOD_SHARE) / n_bad_classes] * n_bad_classes]
    )
    shares = prior_shares
    fail_rates = prior_fail_rates
    prev_log_likelihood = -np.inf
    while True:
        log_joint = (
            np.log(shares)
            + failed @ np.log(fail_rates.T)
            + passed @ np.log1p(-fail_rates.T)
        )
        log_marginals = np.logaddexp.reduce(log_joint, axis=1)
        if (
            abs((log_likelihood := counts @ log_marginals) - prev_log_likelihood)
            <= _TOLERANCE * counts.sum()
        ):
            return (
                log_likelihood
                - (fail_rates.size + n_bad_classes) / 2 * np.log1p(counts.sum()),
                shares,
                fail_rates,
            )
        expected_counts = (
            counts[:, None] * np.exp(log_joint - log_marginals[:, None])
        ).T
        prev_log_likelihood = log_likelihood
        shares = (expected_counts.sum(axis=1) + _PRIOR_DOCUMENTS * prior_shares) / (
            counts.sum() + _PRIOR_DOCUMENTS
        )
        fail_rates = (
            expected_counts @ failed + _PRIOR_DOCUMENTS * prior_fail_rates
        ) / (expected_counts @ (failed | passed) + _PRIOR_DOCUMENTS)
        # Constrain each rule to be no worse than chance, which prevents label switching between classes.
        fail_rates = np.maximum(fail_rates, fail_rates[0])


def _array_literal(values: np.ndarray) -> Column:
    return F.from_json(
        F.lit(json.dumps(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )


def score_documents(
    signals_df: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``base_failed``, ``quality_probability`` and ``kept`` to a DataFrame that has the ``SIGNALS`` columns.

    Two hard filters apply regardless of the votes: a document fails if it has fewer than ``MIN_WORDS`` words
    (including null and empty text), or if over ``MAX_REPEAT_PERCENT`` percent of its words are in repeated phrases.
    Any other document is kept if its probability is at least ``min_probability``. All rows are preserved; duplicate
    rows each count towards the fit and get the same result. Existing columns with the same names are overwritten,
    and empty input produces empty output. The input is checkpointed once for both fitting and scoring, so drop the
    text column first if it is not needed.
    """
    rules = standard_rules() if rules is None else rules
    checkpointed_df = checkpoint(signals_df)
    return _with_quality_flags(
        checkpointed_df, fit(checkpointed_df, rules).posterior(rules), min_probability
    )


def _with_quality_flags(
    signals_df: DataFrame, probability: Column, min_probability: float
) -> DataFrame:
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    scored_df = signals_df.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS)
            | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
            "quality_probability": probability,
        }
    )
    return scored_df.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_documents`` keeps, with exactly the input columns, regardless of their names.

    Only the signals are checkpointed. The text is never stored or shuffled, so ``docs`` is re-read and must be
    deterministic. A Bloom filter of rejected text hashes lets most other rows pass directly; rows that match it
    are rescored to recover false positives.
    """
    rules = standard_rules() if rules is None else rules
    aliases = [
        name if name.lower() == "text" else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    hashed_df = docs.toDF(*aliases).withColumn("hash", F.xxhash64("text"))
    signals_df = checkpoint(with_quality_signals(hashed_df).select("hash", *SIGNALS))
    probability = fit(signals_df, rules).posterior(rules)
    rejected_df = checkpoint(
        _with_quality_flags(signals_df, probability, min_probability)
        .filter("NOT kept")
        .select("hash")
    )
    maybe_rejected_df, passed_df = sieve.split(hashed_df, rejected_df, "hash")
    false_positives_df = _with_quality_flags(
        with_quality_signals(maybe_rejected_df), probability, min_probability
    ).filter("kept")
    return (
        passed_df.select(*aliases)
        .union(false_positives_df.select(*aliases))
        .toDF(*docs.columns)
    )


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = WordSpans.of(texts)
    data, counts = words.data, words.counts
    letter_mask = is_letter(data) & is_code_point_start(data)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.text_offsets[:-1], dtype=np.int32)

    def is_any_of(characters: bytes) -> np.ndarray:
        return np.logical_or.reduce([data == character for character in characters])

    # Assign an ID to each (text, word) pair, so counting IDs across the batch gives per-text word frequencies.
    text_index_by_word, (word_ids, vocabulary) = segment_ids(counts), words.numbered()
    word_ids = factorize_keys(text_index_by_word * len(vocabulary) + word_ids)
    frequencies = np.bincount(word_ids)
    text_index_by_id = np.zeros(len(frequencies), np.int64)
    max_frequencies = np.zeros(len(texts), np.int64)
    text_index_by_id[word_ids] = text_index_by_word
    np.maximum.at(max_frequencies, text_index_by_id, frequencies)
    return {
        "n_words": counts,
        "word_chars": count_per_text(is_solid(data) & is_code_point_start(data)),
        "n_symbols": count_per_text(is_any_of(b"#*$%&|<>")),
        "n_repeat_words": _count_repeated_ngram_words(words, word_ids),
        "n_letters": count_per_text(letter_mask),
        "n_capitals": count_per_text(between(data, "A", "Z")),
        "n_stops": count_per_text(is_any_of(b".!?")),
        "n_letterless_words": sum_per_text(
            ~np.logical_or.reduceat(letter_mask, words.starts), counts
        ),
        "n_distinct_words": np.bincount(text_index_by_id, minlength=len(texts)),
        "n_top_word": max_frequencies,
        **_compute_line_signals(texts, words),
    }


def _count_repeated_ngram_words(
    words: WordSpans, numbers: np.ndarray, size: int = 3
) -> np.ndarray:
    ngram_ids = words.shingle_numbers(size, numbers)
    ngram_starts = ranges(
        counts_to_offsets(words.counts)[:-1], words.shingle_counts(size)
    )
    repeated_starts = ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(numbers), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(size)] = True
    return sum_per_text(in_repeated_ngram, words.counts)


def _compute_line_signals(texts: pa.Array, words: WordSpans) -> dict[str, np.ndarray]:
    lines = WordSpans.of(texts, in_word=lambda data: data != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    n_lines = sum_per_text(has_word, lines.counts)
    _, n_distinct = distinct_per_text(lines.numbered()[0][has_word], n_lines)
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
