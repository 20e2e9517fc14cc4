"""Top-k retrieval within a shard using the Best Position Algorithm (Akbarinia, Pacitti and Valduriez, VLDB 2007).

Each term has a posting list sorted by descending impact. A list's *best position* is the last position up to
which all entries have been seen, either by reading that list or by random access from another.
It never precedes the last position read, so the impacts there give a tighter upper bound on unseen documents' scores.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tideline.llm.batches import counts_to_offsets, ranges

_MAX_LOOKUPS_PER_BATCH = 1 << 20


class SearchCandidates(NamedTuple):
    """The documents scored during a search, including every one that could be in the top k."""

    docs: np.ndarray
    scores: np.ndarray


class ImpactLists:
    """Impact-ordered posting lists for a shard, accessible by list position or by (term, document) key."""

    def __init__(
        self,
        terms: np.ndarray,
        doc_ids: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
        n_docs: int,
    ) -> None:
        keys = terms.astype(np.int64) * n_docs + doc_ids
        key_order = np.argsort(keys)
        self._n_docs = n_docs
        self._keys = keys[key_order]
        self._impacts = impacts[key_order]
        self._starts = counts_to_offsets(np.bincount(terms, minlength=n_terms))
        self._entry_at = np.lexsort((-self._impacts, terms[key_order]))
        self._position = np.empty(len(keys), np.int64)
        self._position[self._entry_at] = (
            np.arange(len(keys)) - self._starts[terms[key_order]]
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, known_scores: np.ndarray
    ) -> SearchCandidates:
        """Score documents until no unseen one can enter the top ``k``, which is seeded with external ``known_scores``.

        A score is the sum of weight times impact over the distinct ``terms``. The search stops only when
        the upper bound is strictly below the k-th score, so all documents tied with that score are found.
        """
        lengths = self._starts[terms + 1] - self._starts[terms]
        can_contribute = (lengths > 0) & (weights > 0)
        terms = terms[can_contribute]
        weights = weights[can_contribute]
        offsets = counts_to_offsets(lengths[can_contribute])
        is_unseen, stride = np.ones(offsets[-1], bool), 1
        doc_ids = [np.empty(0, np.int64)]
        scores = [np.empty(0, np.int64)]
        top_scores = np.sort(known_scores)[-k:]
        while True:
            unseen_indices = np.flatnonzero(is_unseen)
            unseen_offsets = np.searchsorted(unseen_indices, offsets)
            active_lists = np.flatnonzero(np.diff(unseen_offsets))
            position_shifts = self._starts[terms[active_lists]] - offsets[active_lists]
            best_positions = (
                np.maximum(
                    unseen_indices[unseen_offsets[active_lists]] - 1,
                    offsets[active_lists],
                )
                + position_shifts
            )
            upper_bound = (
                weights[active_lists] @ self._impacts[self._entry_at[best_positions]]
            )
            if upper_bound == 0 or (
                len(top_scores) == k and upper_bound < top_scores[0]
            ):
                return SearchCandidates(np.concatenate(doc_ids), np.concatenate(scores))
            # Direct access skips entries that have already been seen, so no document is scored twice.
            read_counts = np.minimum(np.diff(unseen_offsets)[active_lists], stride)
            positions = unseen_indices[
                ranges(unseen_offsets[active_lists], read_counts)
            ] + np.repeat(position_shifts, read_counts)
            new_doc_ids = np.unique(
                self._keys[self._entry_at[positions]] % self._n_docs
            )
            for doc_batch in np.array_split(
                new_doc_ids,
                1 + len(new_doc_ids) * len(active_lists) // _MAX_LOOKUPS_PER_BATCH,
            ):
                entries, is_present = self._look_up(terms[active_lists], doc_batch)
                is_unseen[
                    (self._position[entries] + offsets[active_lists, None])[is_present]
                ] = False
                doc_ids.append(doc_batch)
                scores.append(
                    weights[active_lists] @ (self._impacts[entries] * is_present)
                )
                top_scores = np.sort(np.concatenate([top_scores, scores[-1]]))[-k:]
            stride += (stride + 1) // 2

    def _look_up(
        self, terms: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up every (term, document) pair by random access, returning entry indices and a mask of the pairs found."""
        keys = terms[:, None] * self._n_docs + doc_ids
        entries = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return entries, self._keys[entries] == keys
