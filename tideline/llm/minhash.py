"""MinHash signatures, plus the per-task candidate pruning and exact Jaccard verification steps."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tideline.llm.batches import (
    SLICE_BYTES,
    binary_array,
    bytes_of,
    groups,
    list_array,
    counts_to_offsets,
    segment_ids,
    ranges,
    iter_key_runs,
)
from tideline.llm.words import (
    WordSpans,
    generate_hash_constants,
    distinct_per_text,
    mix64,
    factorize_keys,
    sum_per_text,
)
from tideline.operators.components import compute_component_labels

HASHES_PER_ROUND = 32

_MAX_PAIRS_PER_BATCH = 1 << 16
_MAX_SHINGLES_PER_BATCH = 1 << 16


class SimilarityCriterion:
    """The near-duplicate criterion and the MinHash LSH parameters derived from it.

    Two texts are near-duplicates if their shingle sets (``shingle_words`` words per shingle, ASCII-lowercased)
    have a Jaccard similarity of at least ``threshold``. LSH banding misses a pair exactly at the threshold
    with probability at most ``miss_probability``, and pruning drops a pair only if its probability of being
    a near-duplicate is at most that value. Every reported pair is verified by an exact comparison.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss_probability: float = 1e-6,
        seed: int = 0,
    ):
        if (
            shingle_words < 1
            or not 0.5 <= threshold < 1
            or not 0 < miss_probability < 1
        ):
            raise ValueError(
                "expected a word or more, a threshold from 0.5 up to 1, and a probability above 0"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.miss_probability = miss_probability
        # Each hash is one byte. Six per band keep collisions rare even among billions of unrelated texts.
        self.band_hashes = min(max(6, int(math.log(0.25, threshold))), 16)
        self.bands = math.ceil(
            math.log(miss_probability, 1 - threshold**self.band_hashes)
        )
        n_rounds = math.ceil(self.bands * self.band_hashes / HASHES_PER_ROUND)
        self._multipliers = generate_hash_constants(
            n_rounds * HASHES_PER_ROUND, seed
        ).astype(np.uint32) | np.uint32(1)
        match_rate = threshold + (1 - threshold) / 256
        self.least_matches = [
            min_required_matches(
                HASHES_PER_ROUND * round_number, match_rate, miss_probability / n_rounds
            )
            for round_number in range(1, n_rounds + 1)
        ]

    def sketch(self, texts: pa.Array) -> dict:
        """Return ``n_shingles`` and the MinHash ``signature`` of each text, which is empty if it has no shingles."""
        hashes, counts = self._hashed_sets(texts)
        values = hashes.astype(np.uint32) | np.uint32(1)
        offsets = counts_to_offsets(counts[counts > 0])
        min_hashes = np.empty((len(self._multipliers), len(offsets) - 1), np.uint32)
        for start, end in iter_key_runs(offsets[:-1] // _MAX_SHINGLES_PER_BATCH):
            block = values[offsets[start] : offsets[end]]
            text_starts = offsets[start:end] - offsets[start]
            permuted = np.empty_like(block)
            for row, multiplier in zip(min_hashes[:, start:end], self._multipliers):
                np.minimum.reduceat(
                    np.multiply(block, multiplier, out=permuted), text_starts, out=row
                )
        signatures = mix64(min_hashes.astype(np.uint64)).astype(np.uint8).T
        return {
            "n_shingles": counts,
            "signature": binary_array(
                signatures, counts_to_offsets(counts > 0) * len(min_hashes)
            ),
        }

    def shingles(self, texts: pa.Array) -> dict:
        """Return the distinct shingle hashes of each text as ``shingles``."""
        hashes, counts = self._hashed_sets(texts)
        return {"shingles": list_array(hashes.view(np.int64), counts)}

    def reached_by(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether ``intersection / union`` meets the threshold, using exact integer arithmetic."""
        return (
            self.threshold.denominator * intersection
            >= self.threshold.numerator * union
        )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prune each tile's pairs by signature, and yield every ``node`` in a remaining pair with its ``partners``.

        Rows must be sorted by ``tile``, left side last. Each left row is compared with the right rows that
        have a greater ``order``. A pair that matches in several bands appears in several buckets, so it is
        kept only in its first matching ``band``; a negative band disables this deduplication.
        """
        for rows in groups(batches, "tile"):
            tiles = rows["tile"].to_numpy()
            nodes = rows["node"].to_numpy()
            tile_starts = np.searchsorted(tiles, tiles)
            is_left = rows["is_left"].to_numpy(zero_copy_only=False)
            n_partners = (
                is_left
                * np.bincount(tile_starts[~is_left], minlength=len(rows))[tile_starts]
            )
            for start, end in iter_key_runs(
                counts_to_offsets(n_partners)[tile_starts] // _MAX_PAIRS_PER_BATCH
            ):
                counts = n_partners[start:end]
                left, right = self._survivors(
                    rows,
                    start + segment_ids(counts),
                    ranges(tile_starts[start:end], counts),
                )
                # Emit a node only once, even if it is on both sides of a tile.
                indices = np.concatenate([np.unique(left), np.unique(right)])
                indices = indices[
                    ~pd.Index(
                        tile_starts[indices] * len(rows)
                        + factorize_keys(nodes[indices])
                    ).duplicated()
                ]
                partners = list_array(
                    nodes[right], np.bincount(left, minlength=len(rows))[indices]
                )
                yield rows.select(["tile", "node", "label"]).take(
                    indices
                ).append_column("partners", partners)

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify ``screen``'s pairs by exact Jaccard similarity, and yield spanning edges between their labels.

        Rows must have a ``text`` column and be sorted by ``tile`` and ``node``.
        """
        for rows in groups(batches, "tile"):
            tiles = rows["tile"].to_numpy()
            byte_offsets = counts_to_offsets(pc.binary_length(rows["text"]).to_numpy())[
                np.searchsorted(tiles, tiles)
            ]
            for start, end in iter_key_runs(byte_offsets // SLICE_BYTES):
                labels = rows["label"].to_numpy()[start:end][
                    self._linked_rows(rows[start:end])
                ]
                labels, endpoints = np.unique(labels.ravel(), return_inverse=True)
                roots = labels[
                    compute_component_labels(
                        len(labels), endpoints[0::2], endpoints[1::2]
                    )
                ]
                yield pa.record_batch(
                    {"a": roots[roots != labels], "b": labels[roots != labels]}
                )

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures one round of hashes at a time, pruning each pair as soon as it has too few matches."""
        matches = np.zeros(len(left), np.int64)
        for round_index, min_matches in enumerate(self.least_matches):
            round_hashes = signatures[
                :, round_index * HASHES_PER_ROUND : (round_index + 1) * HASHES_PER_ROUND
            ]
            matches += np.count_nonzero(
                round_hashes[left] == round_hashes[right], axis=1
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans.of(texts).lowered()
        hashes = words.shingle_hashes(self.shingle_words)
        counts = words.shingle_counts(self.shingle_words)
        is_first = ~pd.Index(
            hashes ^ mix64(segment_ids(counts).view(np.uint64))
        ).duplicated()
        return hashes[is_first], sum_per_text(is_first, counts)

    def _survivors(
        self, rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order, sizes, bands = (
            rows[name].to_numpy() for name in ("order", "n_shingles", "band")
        )
        signatures = bytes_of(rows["signature"])[0].reshape(len(rows), -1)
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        is_candidate = (order[left] < order[right]) & self.reached_by(
            min_sizes, max_sizes
        )
        left, right = self.plausible(
            signatures, left[is_candidate], right[is_candidate]
        )
        band_keys = signatures[:, : self.bands * self.band_hashes].view(
            f"S{self.band_hashes}"
        )
        is_first_band = (bands[left] < 0) | (
            (band_keys[left] == band_keys[right]).argmax(axis=1) == bands[left]
        )
        return left[is_first_band], right[is_first_band]

    def _linked_rows(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return the row index pairs that are near-duplicates. Words are compared by bytes, not by hashes."""
        words = WordSpans.of(rows["text"]).lowered()
        shingles = words.shingle_numbers(self.shingle_words, words.numbered()[0])
        shingles, sizes = distinct_per_text(
            shingles, words.shingle_counts(self.shingle_words)
        )
        offsets = counts_to_offsets(sizes)
        tiles = rows["tile"].to_numpy()
        nodes = rows["node"].to_numpy()
        tile_starts = np.searchsorted(tiles, tiles)
        tile_ends = np.searchsorted(tiles, tiles, "right")
        in_left = np.zeros(len(shingles), bool)
        edges = [np.empty((0, 2), np.int64)]
        for left in np.flatnonzero(pc.list_value_length(rows["partners"]).to_numpy()):
            partners = rows["partners"][left].values.to_numpy()
            right = tile_starts[left] + np.searchsorted(
                nodes[tile_starts[left] : tile_ends[left]], partners
            )
            left_shingles = shingles[offsets[left] : offsets[left + 1]]
            in_left[left_shingles] = True
            intersection = sum_per_text(
                in_left[shingles[ranges(offsets[right], sizes[right])]], sizes[right]
            )
            in_left[left_shingles] = False
            matched = right[
                self.reached_by(intersection, sizes[left] + sizes[right] - intersection)
            ]
            edges.append(np.column_stack([np.full_like(matched, left), matched]))
        return np.concatenate(edges)


def min_required_matches(n_hashes: int, match_rate: float, probability: float) -> int:
    """Return the minimum match count at which the posterior P(rate >= ``match_rate``) reaches ``probability``.

    This is the BayesLSH pruning test (Satuluri and Parthasarathy, 2012). Under a uniform prior, m matches
    in n hashes give the posterior Beta(m + 1, n - m + 1). Its tail above p equals the binomial probability
    of at most m successes in n + 1 trials with success rate p.
    """
    successes = np.arange(n_hashes + 1)
    log_binomials = np.log((n_hashes + 2 - successes[1:]) / successes[1:]).cumsum()
    log_probs = successes * math.log(match_rate) + (
        n_hashes + 1 - successes
    ) * math.log1p(-match_rate)
    cdf = np.exp(np.append(0, log_binomials) + log_probs).cumsum()
    return min(int(np.searchsorted(cdf, probability)), n_hashes)
