"""Matrix-free block Jacobi-Davidson solver for the leading eigenpairs of a covariance matrix.

See Sleijpen and van der Vorst (1996), and Paige and Saunders (1975) for the inner MINRES solver. Every matrix product
takes a pass over the data, so the correction equations of an iteration are solved as a batch and share those passes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

TOLERANCE = 64 * np.finfo(float).eps
"""Residual norm at which an eigenpair is locked, relative to the scale of rounding errors in the matrix products."""

_ZERO_THRESHOLD = 1e-20
_RESCALE_THRESHOLD = 1e-3
_BLOCKS_PER_BASIS = 8
_INNER_STEPS = 4
_MAX_ITERATIONS = 500


def leading_eigenpairs(
    matmul: MatrixProduct, dimension: int, n_eigenpairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``n_eigenpairs`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    ``matmul`` multiplies a symmetric positive semidefinite matrix by a block of column vectors. Fewer pairs are
    returned if the matrix has lower rank. The largest-magnitude entry of each eigenvector is positive.
    """
    n_eigenpairs = min(n_eigenpairs, dimension)
    # Oversampling guards against clustered eigenvalues and is cheap compared with the pass over the data.
    block_size = min(dimension, 2 * n_eigenpairs + 8)
    rng = np.random.default_rng(0)
    locked, eigenvalues = np.empty((dimension, 0)), []
    basis = images = np.empty((dimension, 0))
    new_vectors = rng.standard_normal((dimension, block_size))
    scale = 0.0
    for _ in range(_MAX_ITERATIONS):
        if len(eigenvalues) == n_eigenpairs:
            break
        new_vectors = _orthonormalize(new_vectors, np.hstack([locked, basis]))
        if new_vectors.size:
            basis = np.hstack([basis, new_vectors])
            images = np.hstack([images, _project_out(matmul(new_vectors), locked)])
        ritz_values, basis, images = _rayleigh_ritz(basis, images)
        max_eigenvalue = max([*eigenvalues, ritz_values[0]])
        scale = max(scale, ritz_values[0])
        if ritz_values[0] < _RESCALE_THRESHOLD * scale:
            # Recompute the images (A @ basis): they carry rounding errors from much larger eigenpairs that are now locked.
            new_vectors = basis
            basis = basis[:, :0]
            images = images[:, :0]
            scale = 0.0
            continue
        if ritz_values[0] <= _ZERO_THRESHOLD * max_eigenvalue:
            break
        residuals = images - basis * ritz_values
        is_converged = np.linalg.norm(residuals, axis=0) <= TOLERANCE * np.sqrt(
            scale * max_eigenvalue
        )
        n_converged = min(
            int(
                np.cumprod(
                    is_converged & (ritz_values >= _RESCALE_THRESHOLD * scale)
                ).sum()
            ),
            n_eigenpairs - len(eigenvalues),
        )
        if n_converged:
            locked = np.hstack([locked, basis[:, :n_converged]])
            eigenvalues = [*eigenvalues, *ritz_values[:n_converged]]
            basis = basis[:, n_converged:]
            images = _project_out(images[:, n_converged:], locked)
            new_vectors = rng.standard_normal(
                (dimension, max(0, block_size - basis.shape[1]))
            )
        else:
            if basis.shape[1] >= _BLOCKS_PER_BASIS * block_size:
                basis = basis[:, : 2 * block_size]
                images = images[:, : 2 * block_size]
            deflation_basis = np.hstack([locked, basis[:, :block_size]])
            new_vectors = _solve_correction_equations(
                matmul,
                deflation_basis,
                ritz_values[:block_size],
                residuals[:, :block_size],
            )
    else:
        raise RuntimeError(
            f"only {len(eigenvalues)} of {n_eigenpairs} eigenpairs converged"
        )
    signs = (
        np.sign(np.take_along_axis(locked, np.abs(locked).argmax(axis=0)[None], 0))
        if eigenvalues
        else 1
    )
    order = np.argsort(eigenvalues)[::-1]
    return np.array(eigenvalues)[order], (locked * signs)[:, order]


def minres(matmul: MatrixProduct, rhs: np.ndarray, n_steps: int) -> np.ndarray:
    """Return the minimum-residual solution for each column of ``rhs`` in the Krylov subspace of ``n_steps`` products.

    ``matmul`` may apply a different symmetric, possibly indefinite, matrix to each column.
    """
    zeros = np.zeros_like(rhs)
    residual_norm = np.linalg.norm(rhs, axis=0)
    solution = zeros
    vector = _safe_divide(rhs, residual_norm)
    previous_vector = zeros
    beta = 0.0
    direction, previous_direction = zeros, zeros
    (cosine, sine), (previous_cosine, previous_sine) = (1.0, 0.0), (1.0, 0.0)
    for _ in range(n_steps):
        image = matmul(vector)
        alpha = (vector * image).sum(axis=0)
        next_vector = image - alpha * vector - beta * previous_vector
        next_beta = np.linalg.norm(next_vector, axis=0)
        # Apply the last two Givens rotations to the new column of the Lanczos matrix, then compute the next rotation.
        second_superdiagonal = previous_sine * beta
        superdiagonal = sine * alpha + cosine * previous_cosine * beta
        pivot = cosine * alpha - sine * previous_cosine * beta
        diagonal = np.hypot(pivot, next_beta)
        previous_cosine, previous_sine = cosine, sine
        cosine = _safe_divide(pivot, diagonal)
        sine = _safe_divide(next_beta, diagonal)
        new_direction = _safe_divide(
            vector
            - superdiagonal * direction
            - second_superdiagonal * previous_direction,
            diagonal,
        )
        direction, previous_direction = new_direction, direction
        solution = solution + cosine * residual_norm * direction
        residual_norm = -sine * residual_norm
        vector, previous_vector, beta = (
            _safe_divide(next_vector, next_beta),
            vector,
            next_beta,
        )
    return solution


def _solve_correction_equations(
    matmul: MatrixProduct,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
) -> np.ndarray:
    """Approximately solve P (A - shift) P t = -residual for each Ritz pair, where P projects out ``deflation_basis``."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, deflation_basis)
        return _project_out(matmul(vectors) - shifts * vectors, deflation_basis)

    return minres(
        apply_projected_operator,
        -_project_out(residuals, deflation_basis),
        _INNER_STEPS,
    )


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, the corresponding Ritz vectors, and their images under the matrix."""
    projected_matrix = basis.T @ images
    eigenvalues, eigenvectors = np.linalg.eigh(
        (projected_matrix + projected_matrix.T) / 2
    )
    return (
        eigenvalues[::-1],
        basis @ eigenvectors[:, ::-1],
        images @ eigenvectors[:, ::-1],
    )


def _orthonormalize(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return orthonormal columns spanning the component of ``vectors`` orthogonal to the orthonormal ``basis``."""
    for _ in range(2):
        unit_vectors = _safe_divide(vectors, np.linalg.norm(vectors, axis=0))
        vectors, singular_values, _ = np.linalg.svd(
            _project_out(unit_vectors, basis), full_matrices=False
        )
        vectors = vectors[:, singular_values > 1e-8]
    return vectors


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning zero where the denominator is zero."""
    return numerator / np.where(denominator == 0, np.inf, denominator)
