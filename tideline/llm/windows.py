"""Per-block sliding word windows, which :mod:`tideline.llm.substrings` filters at increasing window lengths.

Each block looks up the sorted, distinct hashes of its candidate windows in the corpus and receives one
match bit per hash. The block can recompute that order, so window positions never need to be shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tideline.llm.batches import counts_to_offsets, segment_ids
from tideline.llm.words import WordSpans, generate_hash_constants, mix64

SHORT_LOOKUP_DTYPE = np.dtype([("key", "<u4")])
"""Lookup record for shorter windows, where a hash collision only passes a window on to the next level."""

FULL_LOOKUP_DTYPE = np.dtype([("key", "<u4"), ("check", "<u8"), ("first", "<i8")])
"""Lookup record for full-length windows: a 96-bit hash within the bucket, and the minimum document id."""

_HASH_MULTIPLIERS = generate_hash_constants(2, seed=13) | np.uint64(1)


@dataclass(frozen=True)
class WindowLookups:
    """One lookup record (``questions``) and bucket per distinct candidate window, sorted by bucket.

    ``starts`` holds the candidate positions, ``asked`` maps each candidate to its lookup record, and
    ``settled`` flags the candidates that already have a match within the block.
    """

    buckets: np.ndarray
    questions: np.ndarray
    starts: np.ndarray
    asked: np.ndarray
    settled: np.ndarray


class DocumentBlock:
    """The concatenated words of a block of documents. Windows are represented by a mask of their start positions."""

    def __init__(
        self, ids: np.ndarray, texts: pa.Array, window: int, n_buckets: int
    ) -> None:
        self.words = WordSpans.of(texts)
        self.counts = self.words.counts
        self._ids = ids
        self._window = window
        self._n_buckets = n_buckets

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self.words.hashes()

    @cached_property
    def _whole_windows(self) -> np.ndarray:
        """Mask of the start positions where a full-length window fits within one document."""
        doc_ends = np.repeat(counts_to_offsets(self.counts)[1:], self.counts)
        return np.arange(len(doc_ends)) + self._window <= doc_ends

    def first_candidates(self, length: int) -> np.ndarray:
        """Return a mask of all windows of ``length`` words in documents that fit a full-length window."""
        return build_coverage_mask(self._whole_windows, self._window - length + 1)

    def extend(self, repeated: np.ndarray, length: int, next_length: int) -> np.ndarray:
        """Flag the ``next_length`` windows inside any full-length window whose ``length`` windows are all repeated."""
        prefix_sums = counts_to_offsets(repeated)
        n_required = self._window - length + 1
        all_repeated = np.zeros(len(repeated), bool)
        all_repeated[: len(prefix_sums[n_required:])] = (
            prefix_sums[n_required:] - prefix_sums[:-n_required] == n_required
        )
        return build_coverage_mask(
            all_repeated & self._whole_windows, self._window - next_length + 1
        )

    def survey(self, candidates: np.ndarray, length: int) -> WindowLookups:
        """Sort and deduplicate candidates by hash, so that a hot key costs only one lookup per block."""
        is_full = length == self._window
        starts = np.flatnonzero(candidates)
        hashes = self._hash(starts, length, _HASH_MULTIPLIERS[0])
        keys = ((hashes >> 32) * np.uint64(self._n_buckets) >> 32 << 32) | (
            hashes & 0xFFFFFFFF
        )
        sort_keys = (
            [self._hash(starts, length, _HASH_MULTIPLIERS[1]), keys]
            if is_full
            else [keys]
        )
        order, group_starts, group_ids = sort_and_group(sort_keys)
        ids = self._ids[segment_ids(self.counts)[starts[order]]]
        min_ids = np.minimum.reduceat(ids, group_starts)
        lookups = np.empty(
            len(group_starts), FULL_LOOKUP_DTYPE if is_full else SHORT_LOOKUP_DTYPE
        )
        lookups["key"] = keys[order[group_starts]].astype(np.uint32)
        if is_full:
            lookups["check"], lookups["first"] = (
                sort_keys[0][order[group_starts]],
                min_ids,
            )
        local_matches = (
            ids > min_ids[group_ids]
            if is_full
            else (np.maximum.reduceat(ids, group_starts) > min_ids)[group_ids]
        )
        return WindowLookups(
            (keys[order[group_starts]] >> 32).astype(np.int64),
            lookups,
            starts[order],
            group_ids,
            local_matches,
        )

    def confirmed(
        self, candidates: np.ndarray, length: int, lookup_results: np.ndarray
    ) -> np.ndarray:
        """Flag the candidates that also occur in another document, which at full length must have a smaller id."""
        lookups = self.survey(candidates, length)
        is_duplicate = np.zeros(len(candidates), bool)
        if len(lookup_results) != len(lookups.questions):
            raise RuntimeError(
                "the documents changed between two readings; store them first"
            )
        is_duplicate[lookups.starts] = lookups.settled | lookup_results[lookups.asked]
        return is_duplicate

    def _hash(
        self, starts: np.ndarray, length: int, multiplier: np.uint64
    ) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length if len(starts) else 0):
            hashes *= multiplier
            hashes += self._hashes[offset:][starts]
        return mix64(hashes)


def answer(lookups: np.ndarray) -> np.ndarray:
    """Flag the lookups in a bucket that match one from another block, which at full length must have a smaller id."""
    is_full = lookups.dtype == FULL_LOOKUP_DTYPE
    order, group_starts, group_ids = sort_and_group(
        [lookups["check"], lookups["key"]] if is_full else [lookups["key"]]
    )
    has_match = np.empty(len(lookups), bool)
    if is_full:
        ids = lookups["first"][order]
        has_match[order] = ids > np.minimum.reduceat(ids, group_starts)[group_ids]
    else:
        has_match[order] = (np.diff(group_starts, append=len(order)) > 1)[group_ids]
    return has_match


def sort_and_group(
    columns: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort rows, last column first, and group equal ones. Return the sort order, group starts and group ids."""
    order = np.lexsort(columns) if len(columns) > 1 else np.argsort(columns[0])
    is_first = np.zeros(len(order), bool)
    is_first[:1] = True
    for values in (values[order] for values in columns):
        is_first[1:] |= values[1:] != values[:-1]
    return order, np.flatnonzero(is_first), np.cumsum(is_first) - 1


def build_coverage_mask(starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask covering each flagged position and the ``length - 1`` positions after it."""
    coverage = np.cumsum(starts)
    coverage[length:] -= coverage[:-length].copy()
    return coverage > 0
