"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector scores each text, and P(grade > k) = sigmoid(score - threshold[k]) for increasing
thresholds. Features are hashed words and word prefixes; the prefixes generalize to unseen inflections.

Each text is split into passages of bounded length, and its odds are the mean of the passage odds. Length
alone therefore does not raise the score, and a single abusive passage is still detected in a long document.

Any feature can get a weight, but the L1 penalty keeps most at 0. Training therefore uses an active set: the
executors aggregate the gradient of all features, and the driver fits those whose gradient exceeds the penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import (
    list_array,
    counts_to_offsets,
    segment_ids,
    ranges,
    clean_text,
    with_arrow_columns,
)
from tideline.llm.optimize import bounded_sample, minimize, sigmoid
from tideline.llm.words import WordSpans, hash_spans, is_letter, mix64
from tideline.runtime import checkpoint

MAX_LABELLED_ROWS = 20_000
PASSAGE_WORDS = 600

_FEATURE_BITS = 24
_PREFIX_BYTES = (4, 6)
_MAX_ITERATIONS = 150
_INITIAL_CANDIDATE_FEATURES = 256
_TEXT_BATCH_SIZE = 1000
_NON_LETTER_PATTERN = r"[^\x00-\x7F\pL\pM]"
_SCORES_SCHEMA = "toxic boolean, toxic_probability double, expected_severity double, severity_grade int"
_MATRIX_SCHEMA = (
    "n_passages int, passages array<int>, features array<int>, values array<float>"
)


@dataclass(frozen=True)
class SparseFeatureMatrix:
    """Passage-by-feature COO matrix with ``values[i]`` at ``(rows[i], features[i])``. Each text has at least one row."""

    n_passages: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> SparseFeatureMatrix:
        """Split each text into equal-length passages and count the features in each passage."""
        features, n_words = extract_word_features(texts)
        n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
        text_ids = segment_ids(n_words)
        positions = ranges(np.zeros_like(n_words), n_words)
        passage_ids = (
            counts_to_offsets(n_passages)[text_ids]
            + positions * n_passages[text_ids] // n_words[text_ids]
        )
        keys, counts = np.unique(
            passage_ids[:, None] << 32 | features, return_counts=True
        )
        # A compromise between binary presence and term frequency: values decay slowly with passage length.
        values = (
            np.sqrt(counts)
            * ((1 + np.bincount(passage_ids) / 200) ** -0.25)[keys >> 32]
        )
        return cls(
            n_passages,
            keys >> 32,
            (keys & 0xFFFFFFFF).astype(np.int32),
            values.astype(np.float32),
        )

    @classmethod
    def of_columns(cls, table: pa.Table | pa.RecordBatch) -> SparseFeatureMatrix:
        """Build a matrix from the Arrow columns produced by :meth:`columns`."""
        passages, *entries = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("passages", "features", "values")
        )
        n_passages = table["n_passages"].to_numpy()
        sizes = pc.list_value_length(table["values"]).to_numpy()
        return cls(
            n_passages,
            passages + np.repeat(counts_to_offsets(n_passages)[:-1], sizes),
            *entries,
        )

    def columns(self) -> dict:
        """Convert the matrix to columns with one row per text."""
        text_ids = segment_ids(self.n_passages)[self.rows]
        passages = (self.rows - counts_to_offsets(self.n_passages)[text_ids]).astype(
            np.int32
        )
        sizes = np.bincount(text_ids, minlength=len(self.n_passages))
        list_cols = {
            "passages": passages,
            "features": self.features,
            "values": self.values,
        }
        return {"n_passages": self.n_passages.astype(np.int32)} | {
            n: list_array(v, sizes) for n, v in list_cols.items()
        }

    def narrowed(self, feature_ids: np.ndarray) -> SparseFeatureMatrix:
        """Select the given features and reindex them by their position in ``feature_ids``."""
        indices = (
            pc.index_in(self.features, value_set=pa.array(feature_ids, pa.int32()))
            .fill_null(-1)
            .to_numpy()
        )
        return SparseFeatureMatrix(
            self.n_passages,
            *[entries[indices >= 0] for entries in (self.rows, indices, self.values)],
        )

    def scores(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and each passage's share of its text's odds. Call :meth:`narrowed` first."""
        text_ids = segment_ids(self.n_passages)
        starts = counts_to_offsets(self.n_passages)[:-1]
        passage_scores = np.bincount(
            self.rows, weights[self.features] * self.values, len(text_ids)
        ).astype(float)
        log_sum_exp = np.logaddexp.reduceat(passage_scores, starts)
        return log_sum_exp - np.log(self.n_passages), np.exp(
            passage_scores - log_sum_exp[text_ids]
        )

    def slopes(self, grad_scores: np.ndarray, passage_shares: np.ndarray) -> np.ndarray:
        """Return each entry's contribution to the gradient of its feature's weight."""
        return (np.repeat(grad_scores, self.n_passages) * passage_shares)[
            self.rows
        ] * self.values


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal model: the hashed features with nonzero weight, their weights and the grade thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxic``, ``toxic_probability``, ``expected_severity`` and the median ``severity_grade``.

        A text is toxic if P(grade > 0) exceeds 0.5. Texts without letters, including null and empty ones,
        score 0. Texts are scored in full, using about 20x their size in memory and no shuffle. All rows and
        other columns are preserved; columns with the output names are replaced. Empty input gives empty output.
        """
        return with_arrow_columns(
            docs, clean_text("text"), self._scores, _SCORES_SCHEMA
        )

    def _scores(self, texts: pa.Array) -> dict:
        matrix = SparseFeatureMatrix.of_texts(texts)
        has_letters = (
            np.bincount(
                segment_ids(matrix.n_passages)[matrix.rows], minlength=len(texts)
            )
            > 0
        )
        scores, _ = matrix.narrowed(self.features).scores(self.weights)
        exceedance_probs = (
            sigmoid(scores[:, None] - self.thresholds) * has_letters[:, None]
        )
        return {
            "toxic": exceedance_probs[:, 0] > 0.5,
            "toxic_probability": exceedance_probs[:, 0],
            "expected_severity": exceedance_probs.sum(axis=1),
            "severity_grade": (exceedance_probs > 0.5).sum(axis=1),
        }


def build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    max_rows: int = MAX_LABELLED_ROWS,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled texts and checkpoint their ``grade`` and all their features.

    Grades start at 0 (non-toxic). Labels with a null ID, a null or negative grade or no matching
    document are ignored. Identical texts are deduplicated, keeping the highest grade.
    """
    valid_labels = labels.select(
        "doc_id", F.col(grade).cast("int").alias("grade")
    ).filter("doc_id is not null and grade >= 0")
    sampled = docs.select("doc_id", clean_text("text").alias("text")).join(
        F.broadcast(bounded_sample(valid_labels, max_rows)), "doc_id"
    )
    # Deduplicate by doc_id so that max_rows holds even when IDs are not unique.
    deduplicated = sampled.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max("grade").alias("grade")
    )
    texts = deduplicated.groupBy("text").agg(
        F.max("grade").alias("grade"), F.xxhash64("text").alias("key")
    )
    featurized = with_arrow_columns(
        texts,
        F.col("text"),
        lambda batch: SparseFeatureMatrix.of_texts(batch).columns(),
        _MATRIX_SCHEMA,
    )
    return checkpoint(featurized.drop("text"))


def fit(examples: DataFrame, penalty: float = 0.3) -> SeverityModel:
    """Maximize the log-likelihood of the grades minus ``penalty`` times the L1 norm of the scaled weights.

    Features join the active set in growing batches until no remaining gradient exceeds the penalty. If no
    example has a grade above 0, the model classifies every text as non-toxic.
    """
    features = np.zeros(0, np.int32)
    scales = np.zeros(0)
    matrix, grades, _ = _collect_training_matrix(examples, features)
    if not grades.any():
        return SeverityModel(features, np.zeros(0), np.array([np.inf]))
    weights = np.zeros(0)
    threshold_steps = np.zeros(grades.max())
    max_candidates = _INITIAL_CANDIDATE_FEATURES
    while True:
        weights, threshold_steps = _fit_weights(
            matrix, grades, scales, penalty, weights, threshold_steps
        )
        model = SeverityModel(features, weights, _steps_to_thresholds(threshold_steps))
        candidates = (
            _select_candidate_features(examples, model, penalty)
            .limit(max_candidates)
            .toArrow()
        )
        if not len(candidates):
            return model
        features = np.append(features, candidates["feature"])
        scales = np.append(scales, candidates["scale"])
        weights = np.append(weights, np.zeros(len(candidates)))
        max_candidates = 4 * max_candidates
        matrix, *_ = _collect_training_matrix(examples, features)


def refine_grades(examples: DataFrame, levels: int) -> DataFrame:
    """Convert binary labels to grades by binning the positive examples into quantiles 1 to ``levels``.

    Examples are ranked by the score of a model fitted on the binary labels alone. Prefer
    human-annotated severity grades when they are available.
    """
    model = fit(examples)
    matrix, grades, keys = _collect_training_matrix(
        examples.filter(F.col("grade") > 0), model.features
    )
    if not len(grades):
        return examples
    scores, _ = matrix.scores(model.weights)
    refined_grades = 1 + np.searchsorted(
        np.quantile(scores, np.arange(1, levels) / levels), scores
    ).astype(np.int32)
    grade_lookup = F.broadcast(
        examples.sparkSession.createDataFrame(
            pa.table({"key": keys, "grade": refined_grades})
        )
    )
    return examples.drop("grade").join(grade_lookup, "key", "left").fillna({"grade": 0})


def extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of hashed features per word (a run of letters in any script) and the word count of each text."""
    words = WordSpans.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, _NON_LETTER_PATTERN, " ")),
        in_word=is_letter,
    )
    hashes = [words.hashes()]
    for length in _PREFIX_BYTES:
        prefix_hashes = hash_spans(
            words.data, words.starts, np.minimum(words.ends, words.starts + length)
        )
        hashes.append(mix64(prefix_hashes + np.uint64(length)))
    return (np.column_stack(hashes) >> 64 - _FEATURE_BITS).view(np.int64), words.counts


def _steps_to_thresholds(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(steps[0], np.logaddexp(0, steps[1:])))


def _negative_log_likelihood(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to each text's lower and upper threshold."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    # P(grade) = sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper))
    lower_logits = bounds[grades] - scores
    upper_logits = scores - bounds[grades + 1]
    widths = np.maximum(np.diff(bounds), 1e-12)[grades]
    width_term = np.exp(-widths) / -np.expm1(-widths)
    loss = (
        np.logaddexp(0, lower_logits)
        + np.logaddexp(0, upper_logits)
        - np.log(-np.expm1(-widths))
    ).sum()
    return loss, sigmoid(lower_logits) + width_term, -sigmoid(upper_logits) - width_term


def _fit_weights(
    matrix: SparseFeatureMatrix,
    grades: np.ndarray,
    scales: np.ndarray,
    penalty: float,
    weights: np.ndarray,
    steps: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and threshold steps from a warm start. Scaling the weights evens out the curvature of the loss."""
    n_features = len(weights)
    n_bounds = len(steps) + 2

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_weights = params[:n_features]
        steps = params[n_features:]
        scores, passage_shares = matrix.scores(scaled_weights / scales)
        loss, grad_lower, grad_upper = _negative_log_likelihood(
            scores, grades, _steps_to_thresholds(steps)
        )
        grad_bounds = np.bincount(grades, grad_lower, n_bounds) + np.bincount(
            grades + 1, grad_upper, n_bounds
        )
        grad_steps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
            1, sigmoid(steps[1:])
        )
        grad_scaled = (
            np.bincount(
                matrix.features,
                matrix.slopes(-grad_lower - grad_upper, passage_shares),
                n_features,
            )
            / scales
        )
        smooth_l1 = np.hypot(scaled_weights, 0.05)
        return loss + penalty * smooth_l1.sum(), np.append(
            grad_scaled + penalty * scaled_weights / smooth_l1, grad_steps
        )

    params = minimize(
        loss_and_gradient, np.append(weights * scales, steps), _MAX_ITERATIONS
    )
    return params[:n_features] / scales, params[n_features:]


def _select_candidate_features(
    examples: DataFrame, model: SeverityModel, penalty: float
) -> DataFrame:
    """Return the inactive features whose gradient exceeds the penalty, by descending gradient magnitude.

    A feature's ``scale`` grows with its frequency, so common words are not selected by chance.
    """
    partial_grads = examples.mapInArrow(
        partial(_compute_gradients, model), "feature int, slope double, square double"
    )
    scale = F.sqrt(1 + F.round(F.sum("square"), 6) / 16)
    grad_magnitude = F.round(F.abs(F.sum("slope")) / scale, 9)
    feature_stats = partial_grads.groupBy("feature").agg(
        scale.alias("scale"), grad_magnitude.alias("steepness")
    )
    # The margin avoids an extra pass for features that would get a near-zero weight.
    return feature_stats.filter(F.col("steepness") > 1.25 * penalty).orderBy(
        F.desc("steepness"), "feature"
    )


def _compute_gradients(
    model: SeverityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    col_names = ["feature", "slope", "square"]
    totals = []
    for chunk in (
        batch[i : i + _TEXT_BATCH_SIZE]
        for batch in batches
        for i in range(0, len(batch), _TEXT_BATCH_SIZE)
    ):
        matrix = SparseFeatureMatrix.of_columns(chunk)
        scores, passage_shares = matrix.narrowed(model.features).scores(model.weights)
        _, grad_lower, grad_upper = _negative_log_likelihood(
            scores, chunk["grade"].to_numpy(), model.thresholds
        )
        arrays = [
            matrix.features,
            matrix.slopes(-grad_lower - grad_upper, passage_shares),
            matrix.values.astype(float) ** 2,
        ]
        grouped = pa.concat_tables([*totals, pa.table(arrays, col_names)]).group_by(
            "feature", use_threads=False
        )
        totals = [
            grouped.aggregate([("slope", "sum"), ("square", "sum")]).rename_columns(
                col_names
            )
        ]
    for total in totals:
        yield from total.filter(~np.isin(total["feature"], model.features)).to_batches()


def _collect_training_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[SparseFeatureMatrix, np.ndarray, np.ndarray]:
    """Collect the matrix of the given features, the grades and the keys to the driver, in deterministic order."""

    def select_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = SparseFeatureMatrix.of_columns(batch).narrowed(features).columns()
            yield pa.record_batch(
                {"key": batch["key"], "grade": batch["grade"], **columns}
            )

    table = (
        examples.mapInArrow(select_features, f"key long, grade int, {_MATRIX_SCHEMA}")
        .toArrow()
        .sort_by("key")
    )
    return (
        SparseFeatureMatrix.of_columns(table),
        table["grade"].to_numpy(),
        table["key"].to_numpy(),
    )
