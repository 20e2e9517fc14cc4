import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import collect_sorted
from tests.support.frames import create_df
from tideline.llm import queries, whitening
from tideline.llm.eigenpairs import leading_eigenpairs, minres

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def create_embeddings_df(spark, vectors, extra_schema=""):
    return create_df(spark, EMBEDDINGS_SCHEMA + extra_schema, list(enumerate(vectors)))


def reference_whitening(vectors, n_components):
    """Return the distinct vector count, per-row deviations, whitened values and explained variance ratios."""
    quantized = np.floor(256 * np.array(vectors, float)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    scaled = len(distinct) * quantized.astype(object) - distinct.astype(object).sum(
        axis=0
    )
    centered = (scaled / len(distinct)).astype(float)
    _, singular_values, axes = np.linalg.svd(
        np.unique(centered, axis=0) / math.sqrt(len(distinct)), full_matrices=False
    )
    whitened = centered @ axes[:n_components].T / singular_values[:n_components]
    return (
        len(distinct),
        (scaled**2).sum(axis=1).tolist(),
        whitened,
        singular_values[:n_components] ** 2 / (singular_values**2).sum(),
    )


def assert_close_up_to_sign(actual, expected, tolerance=1e-9):
    actual = np.array(actual)
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=tolerance
    )


def test_whitened_embeddings_match_dense_svd(spark, data_dir):
    vectors = (
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    valid_vectors = [
        vector
        for vector in vectors
        if vector is not None and np.isfinite(np.array(vector, float)).all()
    ]
    count, deviations, whitened, explained = reference_whitening(valid_vectors, 4)
    actual = (
        queries.whitened_embeddings(spark, data_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    assert actual["component"].to_pylist() == [1, 2, 3, 4] * len(valid_vectors) and set(
        actual["n"].to_pylist()
    ) == {count}
    assert actual["deviation"].to_pylist()[::4] == deviations
    assert_close_up_to_sign(actual["whitened"].to_numpy().reshape(-1, 4), whitened)
    np.testing.assert_allclose(
        actual["explained"].to_numpy()[:4], explained, rtol=1e-12
    )
    assert actual["identity_error"][0].as_py() < 1e-12


def test_handles_duplicates_invalid_vectors_and_large_mean_across_partitions(spark):
    valid_vectors = (
        np.random.default_rng(0).standard_normal((200, 6)) * [9, 5, 3, 2, 1, 1]
        + [1e11, 0, 0, 200, 0, 0]
    ).tolist()
    valid_vectors += [valid_vectors[0]] * 100 + [
        [value + 1e-9 for value in valid_vectors[1]],
        [*valid_vectors[2][:4], 0.0, -0.0],
    ]
    invalid_vectors = [
        None,
        [1.0, None, 1, 1, 1, 1],
        [math.nan] * 6,
        [math.inf] * 7,
        [-math.inf, 1, 1, 1, 1, 1],
    ]
    df = create_embeddings_df(
        spark,
        [*valid_vectors, valid_vectors[2][:4], *invalid_vectors],
        ", whitened int, row int, vector int",
    ).repartition(5)
    whitener = whitening.fit(df, 3, task_entries=300)
    count, deviations, whitened, explained = reference_whitening(
        [*valid_vectors, valid_vectors[-1]], 3
    )
    rows = collect_sorted(whitener.transform(df), "vec_id")
    assert (
        whitener.centring.count == count == 201
        and [row.deviation for row in rows] == deviations
    )
    assert_close_up_to_sign([row.whitened for row in rows], whitened)
    assert whitener.explained == pytest.approx(explained, rel=1e-12)


@pytest.mark.parametrize(
    "vectors, n_components",
    [
        ([], 0),
        ([None], 0),
        ([[], []], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[0.0, 0, 0], [1.0, 2, 3], [2.0, 4, 6]], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    df = create_embeddings_df(spark, vectors)
    rows = whitening.fit(df, 4).transform(df).collect()
    assert [len(row.whitened) for row in rows] == [
        n_components for vector in vectors if vector is not None
    ]


def test_deviation_is_null_on_int64_overflow(spark):
    df = create_embeddings_df(spark, [[1e300, 0.0], [-1e300, 0.0], [0.0, 0.0]])
    rows = collect_sorted(whitening.fit(df, 1).transform(df), "vec_id")
    assert [row.deviation for row in rows] == [None, None, 0]
    assert [row.whitened[0] for row in rows] == pytest.approx(
        [1.5**0.5, -(1.5**0.5), 0]
    )


@pytest.mark.parametrize(
    "spreads",
    [
        np.ones(400),
        np.r_[1e7, np.ones(199)],
        np.r_[1e6, 1e3, 0.99 ** np.arange(298)],
        np.r_[3.0, 2.0, np.zeros(98)],
    ],
)
def test_eigensolver_reaches_double_precision_on_difficult_spectra(spreads):
    rng = np.random.default_rng(1)
    rotation = np.linalg.qr(rng.standard_normal((len(spreads), len(spreads))))[0]
    data = (rng.standard_normal((1500, len(spreads))) * spreads) @ rotation
    block_widths = []

    def apply_gram_matrix(columns):
        block_widths.append(columns.shape[1])
        return data.T @ (data @ columns)

    eigenvalues, eigenvectors = leading_eigenpairs(apply_gram_matrix, len(spreads), 4)
    _, singular_values, axes = np.linalg.svd(data, full_matrices=False)
    rank = min(4, np.count_nonzero(spreads))
    np.testing.assert_allclose(eigenvalues, singular_values[:rank] ** 2, rtol=1e-8)
    assert_close_up_to_sign(
        eigenvectors, axes[:rank].T, 1e-5 if spreads[0] > 1e3 else 1e-10
    )
    assert (
        np.abs(apply_gram_matrix(eigenvectors) - eigenvectors * eigenvalues).max()
        < 1e-13 * eigenvalues[0]
    )
    assert max(block_widths) < len(spreads)


def test_finds_all_repeated_eigenvalues():
    diagonal = np.r_[np.full(3, 5.0), np.linspace(4.9, 1, 200)]
    eigenvalues, eigenvectors = leading_eigenpairs(
        lambda columns: diagonal[:, None] * columns, len(diagonal), 4
    )
    np.testing.assert_allclose(eigenvalues, [5, 5, 5, 4.9], rtol=1e-13)
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(4), atol=1e-13)


def test_minres_minimizes_residual_over_krylov_subspace():
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((12, 12))
    matrix, rhs = matrix + matrix.T, rng.standard_normal(12)
    krylov_basis = np.column_stack(
        [np.linalg.matrix_power(matrix, power) @ rhs for power in range(5)]
    )
    solution = minres(
        lambda columns: matrix @ columns, np.column_stack([rhs, np.zeros(12)]), 5
    )
    np.testing.assert_allclose(
        solution[:, 0],
        krylov_basis @ np.linalg.lstsq(matrix @ krylov_basis, rhs)[0],
        atol=1e-9,
    )
    assert not solution[:, 1].any()
