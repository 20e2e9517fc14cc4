"""Document fingerprinting with one-permutation MinHash.

Based on Li, Owen and Zhang (one-permutation hashing, 2012), Shrivastava (optimal densification,
2017), and Li and Koenig (b-bit hashing, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import list_array, segment_ids, clean_text, with_arrow_columns
from tideline.llm.words import WordSpans, generate_hash_constants, mix64

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins`` bins with ``bits`` bits each. They are comparable only under identical settings."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and bins * bits a multiple of 64"
            )

    def add(
        self,
        docs_df: DataFrame,
        text_col: str = "text",
        output_col: str = "fingerprint",
    ) -> DataFrame:
        """Add a column with the fingerprint of each full text, packed into an array of longs. Does not shuffle.

        The fingerprint depends only on the set of word shingles after ASCII lowercasing. A text shorter than
        ``shingle_words`` counts as one shingle. Null, empty and blank texts share a fingerprint distinct from all others.
        All rows and other columns are preserved; an existing ``output_col`` is replaced. Empty input gives
        empty output. Each text is processed in full, using about 20 times its size in memory.
        """

        def compute_fingerprints(texts: pa.Array) -> dict:
            packed = self._pack(self._densify(self._bin_minima(texts), probes))
            return {
                output_col: list_array(
                    packed.ravel(), np.full(len(texts), packed.shape[1])
                )
            }

        probes = (
            generate_hash_constants(self.bins**2, self.seed + 1)
            .reshape(self.bins, -1)
            .argsort(axis=0)
            .astype(np.uint16)
        )
        return with_arrow_columns(
            docs_df,
            clean_text(text_col),
            compute_fingerprints,
            f"`{output_col}` array<long>",
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts from their fingerprints, between 0 and 1.

        The estimate corrects for collisions: different minima have the same retained bits with probability ``1 / 2**bits``.
        """
        low_bit_mask = (
            sum(1 << offset for offset in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatched_bins(a: Column, b: Column) -> Column:
            diff_bits = a.bitwiseXOR(b)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    F.shiftrightunsigned(diff_bits, 1 << step)
                )
            return F.bit_count(diff_bits.bitwiseAND(F.lit(low_bit_mask).cast("long")))

        n_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatched_bins),
            F.lit(0),
            lambda acc, count: acc + count,
        )
        estimate = 1 - n_mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _bin_minima(self, texts: pa.Array) -> np.ndarray:
        """Hash each shingle once, assign it to a bin by its high bits, and return the minimum hash per bin."""
        words = WordSpans.of(texts).lowered()
        hashes = mix64(
            words.shingle_hashes(self.shingle_words)
            + generate_hash_constants(1, self.seed)
        )
        counts = words.shingle_counts(self.shingle_words)
        bins = ((hashes >> 32) * np.uint64(self.bins) >> 32).view(np.int64)
        minima = np.full((len(texts), self.bins), _EMPTY_BIN)
        np.minimum.at(
            minima.ravel(), segment_ids(counts) * self.bins + bins, hashes >> 1
        )
        minima[counts == 0] = 0
        return minima

    def _densify(self, minima: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Fill each empty bin with the value of the first non-empty bin in its own random probe sequence."""
        original, dense = minima.ravel(), minima.flatten()
        empty_indices = np.flatnonzero(original == _EMPTY_BIN)
        bins = empty_indices % self.bins
        for probe in probes:
            if not len(empty_indices):
                break
            dense[empty_indices] = probed_values = original[
                empty_indices - bins + probe[bins]
            ]
            still_empty = probed_values == _EMPTY_BIN
            empty_indices = empty_indices[still_empty]
            bins = bins[still_empty]
        return dense.reshape(minima.shape)

    def _pack(self, minima: np.ndarray) -> np.ndarray:
        # Salt each bin; otherwise all bins densified from the same value would collide together.
        low_bits = mix64(
            minima + generate_hash_constants(self.bins, self.seed + 2)
        ) & np.uint64((1 << self.bits) - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return (
            (low_bits.reshape(len(low_bits), -1, len(shifts)) << shifts)
            .sum(axis=2)
            .view(np.int64)
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda part: F.lpad(F.hex(part), 16, "0")), ""
        )
    )
