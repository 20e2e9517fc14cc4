"""PCA whitening of embeddings: project onto the leading principal components and scale each to unit variance.

The covariance matrix is never materialized. Distinct vectors are checkpointed once in packed blocks, and the
eigensolver (:mod:`tideline.llm.eigenpairs`) only needs covariance-matrix products, each taking one pass over the
blocks. The driver holds only a few vectors per component, regardless of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import (
    binary_array,
    bytes_of,
    list_array,
    counts_to_offsets,
    ranges,
    slices,
    with_arrow_columns,
)
from tideline.llm.eigenpairs import leading_eigenpairs
from tideline.runtime import checkpoint, column

RESOLUTION = 256
TASK_ENTRIES = 16 << 20

# Quantized values are clipped to this magnitude so that the difference of any two fits in 64 bits.
_MAX_MAGNITUDE = 2.0**61
_INT_BYTE_WIDTHS = (2, 4, 8)


@dataclass(frozen=True)
class CentringStats:
    """The quantization ``resolution`` and the exact per-dimension ``sums`` of the ``count`` distinct vectors."""

    resolution: int
    count: int
    sums: tuple[int, ...]

    def centred(self, whole: np.ndarray) -> np.ndarray:
        """Subtract the mean from quantized rows, integer part first, so that a large mean loses no precision."""
        mean_parts = [divmod(total, max(self.count, 1)) for total in self.sums]
        fractions = np.array(
            [remainder / max(self.count, 1) for _, remainder in mean_parts]
        )
        return (
            whole - np.array([quotient for quotient, _ in mean_parts], np.int64)
        ) - fractions

    def deviations(self, whole: np.ndarray) -> pa.Array:
        """Return each row's exact squared distance from the mean times ``count`` squared, or null on int64 overflow."""
        sums = np.array([total % 2**64 for total in self.sums], np.uint64)
        # Unsigned arithmetic wraps around, so the result is exact whenever it fits.
        wrapped = (
            ((np.uint64(self.count) * whole.view(np.uint64) - sums) ** 2)
            .sum(axis=1)
            .view(np.int64)
        )
        estimate = ((self.count * self.centred(whole)) ** 2).sum(axis=1)
        return pa.array(wrapped, mask=(estimate > 1.5 * 2**63) | (wrapped < 0))


@dataclass(frozen=True)
class Whitener:
    """A fitted whitening model: principal ``components`` as columns, with their ``variances`` in quantized units.

    ``identity_error`` is the maximum absolute difference between the whitened training covariance and the identity.
    """

    centring: CentringStats
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(variance / self.total_variance) for variance in self.variances]

    def transform(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add ``whitened``, an array with one value per component, and ``deviation`` (see :class:`CentringStats`).

        Rows whose vector is null or has a null or non-finite entry are dropped. All other rows, including
        duplicates, keep their other columns; columns with the output names are replaced. Vectors are
        zero-padded or truncated to the fitted dimension. No shuffle is required.
        """
        output_schema = "whitened array<double>, deviation long"
        return with_arrow_columns(
            _filter_valid_vectors(df, vector_col),
            _cast_to_doubles(vector_col),
            self._project,
            output_schema,
        )

    def _project(self, vectors: pa.ListArray) -> dict:
        quantized = _quantize_vectors(
            vectors, len(self.centring.sums), self.centring.resolution
        )
        whitened = (
            self.centring.centred(quantized) @ self.components / np.sqrt(self.variances)
        )
        sizes = np.full(len(quantized), len(self.variances))
        return {
            "whitened": list_array(whitened.ravel(), sizes),
            "deviation": self.centring.deviations(quantized),
        }


def fit(
    df: DataFrame,
    n_components: int,
    vector_col: str = "embedding",
    resolution: int = RESOLUTION,
    task_entries: int = TASK_ENTRIES,
) -> Whitener:
    """Fit the leading principal components of the vectors, quantized as ``floor(value * resolution)``.

    Quantized vectors are deduplicated, so duplicates neither bias the result nor skew a task. Null vectors and
    those with a null or non-finite entry are excluded. Shorter and empty vectors are zero-padded, and quantized
    entries are clipped to a magnitude of 2**61. Zero-variance directions are dropped, so empty input or a single
    vector yields no components. For tied eigenvalues, any basis of the eigenspace may be returned. Other
    columns are ignored.
    """
    vectors = _filter_valid_vectors(df, vector_col).select(
        _cast_to_doubles(vector_col).alias("vector")
    )
    packed = with_arrow_columns(
        vectors,
        F.col("vector"),
        partial(_pack_rows, resolution),
        "row binary, length int",
    )
    deduplicated = packed.groupBy("row").agg(F.max("length").alias("length"))
    blocks = checkpoint(
        deduplicated.mapInArrow(
            _pack_blocks, "data binary, n_rows int, width int, length int"
        )
    )
    count, dimension = blocks.agg(
        F.zeroifnull(F.sum("n_rows")), F.zeroifnull(F.max("length"))
    ).first()
    blocks = blocks.coalesce(max(1, math.ceil(count * dimension / task_entries)))

    # Sum the high and low 32 bits separately so that per-block sums cannot overflow 64 bits.
    high_low_sums = _sum_over_blocks(
        blocks,
        dimension,
        lambda x: [(x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)],
        2,
        exact=True,
    )
    centring = CentringStats(
        resolution,
        count,
        tuple((int(high) << 32) + int(low) for high, low in high_low_sums.T),
    )

    def covariance_matmul(columns: np.ndarray) -> np.ndarray:
        return (
            _sum_over_blocks(
                blocks,
                dimension,
                partial(_scatter_product, centring, columns),
                columns.shape[1],
            ).T
            / count
        )

    variances, eigenvectors = leading_eigenpairs(
        covariance_matmul, dimension, n_components
    )
    if not len(variances):
        return Whitener(centring, eigenvectors, variances, 0.0, 0.0)
    sum_of_squares = _sum_over_blocks(
        blocks, dimension, lambda x: [(centring.centred(x) ** 2).sum(0)], 1
    )
    whitening_matrix = eigenvectors / np.sqrt(variances)
    identity_error = np.abs(
        whitening_matrix.T @ covariance_matmul(whitening_matrix)
        - np.eye(len(variances))
    ).max()
    return Whitener(
        centring,
        eigenvectors,
        variances,
        float(sum_of_squares.sum() / count),
        float(identity_error),
    )


def _cast_to_doubles(vector_col: str) -> Column:
    return column(vector_col).cast("array<double>")


def _filter_valid_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    # array_contains returns null if the value is absent and the array contains a null, so those rows are dropped too.
    has_non_finite = [
        F.array_contains(_cast_to_doubles(vector_col), value)
        for value in (math.nan, math.inf, -math.inf)
    ]
    return df.filter(~(has_non_finite[0] | has_non_finite[1] | has_non_finite[2]))


def _quantize_vectors(
    vectors: pa.ListArray, dimension: int, resolution: int
) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    entries = np.clip(
        vectors.flatten().to_numpy(),
        -_MAX_MAGNITUDE / resolution,
        _MAX_MAGNITUDE / resolution,
    )
    return _as_matrix(
        np.floor(entries * resolution).astype(np.int64), lengths, dimension
    )


def _as_matrix(entries: np.ndarray, lengths: np.ndarray, dimension: int) -> np.ndarray:
    """Reshape flattened rows into a matrix, zero-padding or truncating each row to ``dimension``."""
    if (lengths == dimension).all():
        return entries.reshape(len(lengths), dimension)
    matrix = np.zeros((len(lengths), max(dimension, lengths.max())), entries.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = entries
    return np.ascontiguousarray(matrix[:, :dimension])


def _pack_rows(resolution: int, vectors: pa.ListArray) -> dict:
    """Serialize each quantized vector canonically: the integer byte width, then the entries without trailing zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    quantized = _quantize_vectors(vectors, lengths.max(), resolution)
    trimmed_lengths = ((quantized != 0) * np.arange(1, quantized.shape[1] + 1)).max(
        axis=1, initial=0
    )
    widths = np.take(
        _INT_BYTE_WIDTHS,
        np.searchsorted(
            [2**15, 2**31], np.abs(quantized).max(axis=1, initial=0), "right"
        ),
    )
    offsets = counts_to_offsets(1 + trimmed_lengths * widths)
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[:-1]] = widths
    for width in np.unique(widths):
        mask = widths == width
        entries = quantized[mask][
            np.arange(quantized.shape[1]) < trimmed_lengths[mask, None]
        ]
        data[ranges(offsets[:-1][mask] + 1, trimmed_lengths[mask] * width)] = (
            entries.astype(f"<i{width}").view(np.uint8)
        )
    return {"row": binary_array(data, offsets), "length": lengths}


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group packed rows by byte width into matrices of about 1 MB that later passes can read without decoding."""
    for batch in filter(len, batches):
        length = pc.max(batch["length"]).as_py()
        for data, offsets in map(bytes_of, slices(batch["row"])):
            widths = data[offsets[:-1]]
            sizes = np.diff(offsets) - 1
            for width in np.unique(widths).tolist():
                mask = widths == width
                entries = data[ranges(offsets[:-1][mask] + 1, sizes[mask])].view(
                    f"<i{width}"
                )
                matrix = _as_matrix(entries, sizes[mask] // width, length)
                metadata = [
                    pa.array([value], pa.int32())
                    for value in (len(matrix), width, length)
                ]
                yield pa.record_batch(
                    [pa.array([matrix.tobytes()]), *metadata],
                    ["data", "n_rows", "width", "length"],
                )


def _scatter_product(
    centring: CentringStats, columns: np.ndarray, whole: np.ndarray
) -> np.ndarray:
    centred = centring.centred(whole)
    return (centred @ columns).T @ centred


def _sum_over_blocks(
    blocks: DataFrame,
    dimension: int,
    block_fn: Callable[[np.ndarray], np.ndarray],
    n_rows: int,
    exact: bool = False,
) -> np.ndarray:
    """Sum ``block_fn``'s ``n_rows`` by ``dimension`` result over all blocks. Spark adds the partial sums element-wise."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_results = (
            np.asarray(block_fn(block)) for block in _unpack_blocks(batches, dimension)
        )
        for partial_sum in (
            block_results
            if exact
            else [sum(block_results, np.zeros((n_rows, dimension)))]
        ):
            yield pa.record_batch(
                {"entry": np.arange(partial_sum.size), "value": partial_sum.ravel()}
            )

    partial_sums = blocks.mapInArrow(
        compute_partial_sums, f"entry long, value {'long' if exact else 'double'}"
    )
    summed = (
        partial_sums.groupBy("entry")
        .agg(F.sum(F.col("value").cast("decimal(28,0)" if exact else "double")))
        .toArrow()
    )
    totals = np.zeros(n_rows * dimension, object if exact else float)
    totals[summed[0].to_numpy()] = summed[1].to_numpy()
    return totals.reshape(n_rows, dimension)


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for data, n_rows, width, length in zip(
            batch["data"], *[col.to_pylist() for col in batch.columns[1:]]
        ):
            entries = np.frombuffer(data.as_buffer(), f"<i{width}").astype(np.int64)
            yield _as_matrix(entries, np.full(n_rows, length), dimension)
