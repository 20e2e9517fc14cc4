"""Word tokenization and shingling for batches of texts, computed on their UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideline.llm.batches import (
    binary_array,
    bytes_of,
    counts_to_offsets,
    segment_ids,
    ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the multipliers of SplitMix64.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_solid(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or part of a non-ASCII character."""
    return between(data | 0x20, "a", "z") | (data >= 0x80)


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a code point."""
    return data & 0xC0 != 0x80


@dataclass(frozen=True)
class WordSpans:
    """Newline-terminated texts concatenated in ``data``, with the byte spans of their words."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, in_word=is_solid) -> WordSpans:
        """Tokenize texts into runs of bytes matching ``in_word``. The predicate must not match a newline."""
        data, offsets = bytes_of(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        boundaries = np.flatnonzero(np.diff(in_word(data), prepend=False))
        return cls(data, offsets, boundaries[0::2].copy(), boundaries[1::2].copy())

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_offsets))

    def lowered(self) -> WordSpans:
        """Return a copy with ASCII letters lowercased."""
        return replace(
            self, data=self.data | between(self.data, "A", "Z") * np.uint8(0x20)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return hash_spans(self.data, self.starts, self.ends)

    def as_array(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return (
            binary_array(self.data, boundaries)
            .take(np.arange(0, len(boundaries) - 1, 2))
            .cast(pa.binary())
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the vocabulary of this batch."""
        encoded = self.as_array().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def shingle_counts(self, size: int) -> np.ndarray:
        """Count the shingles of ``size`` words per text. A shorter text has one, or none if it has no words."""
        counts = self.counts
        return np.maximum(counts - size + 1, np.minimum(counts, 1))

    def shingle_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of each shingle in text order, stable across batches."""
        hashes = np.uint64(0)
        for column in self._shingle_columns(self.hashes(), size):
            hashes = hashes * _GOLDEN + column
        return mix64(hashes)

    def shingle_numbers(self, size: int, word_ids: np.ndarray) -> np.ndarray:
        """Assign zero-based ids that two shingles in this batch share if and only if their word ids are equal."""
        base = int(word_ids.max(initial=0)) + 2
        keys, upper_bound = np.int64(0), 1
        for column in self._shingle_columns(word_ids + 1, size):
            if upper_bound * base >= 1 << 63:
                keys, upper_bound = factorize_keys(keys), len(keys)
            keys = keys * base + column
            upper_bound = upper_bound * base
        return factorize_keys(keys)

    def _shingle_columns(self, values: np.ndarray, size: int):
        """Yield one array of word values per shingle position, zero-padded past the end of each text."""
        counts = self.counts
        padded_offsets = counts_to_offsets(counts + size)
        padded = np.zeros(padded_offsets[-1], values.dtype)
        padded[ranges(padded_offsets[:-1], counts)] = values
        starts = ranges(padded_offsets[:-1], self.shingle_counts(size))
        return (padded[position:][starts] for position in range(size))


def factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based ids in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def distinct_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's values, which must be below 2**40. Return the values and per-text counts."""
    keys = np.sort(segment_ids(counts) << 40 | values.astype(np.int64))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys & (1 << 40) - 1, np.bincount(keys >> 40, minlength=len(counts))


def sum_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum integers or booleans over consecutive segments whose lengths are given by ``counts``."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans by summing their mixed 8-byte chunks, each salted with its distance from the span's end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n_chunks = (ends - starts + 7) >> 3
    offsets = counts_to_offsets(n_chunks)
    chunk_starts = np.repeat(starts - 8 * offsets[:-1], n_chunks) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining = np.repeat(ends, n_chunks) - chunk_starts
    chunks = chunk_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(mix64(chunks + remaining.view(np.uint64) * _GOLDEN), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def generate_hash_constants(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are stable across releases, unlike those of NumPy's generators."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN
        + mix64(np.array([seed], np.uint64))
    )
