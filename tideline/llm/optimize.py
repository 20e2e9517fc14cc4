"""Shared training utilities for the small models: bounded sampling of labelled rows and an L-BFGS optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HISTORY = 10
_ENOUGH_DECREASE = 1e-4
_LEAST_STEP = 1e-12


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic pseudo-random sample: the ``max_rows`` rows with the smallest hashes."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(max_rows)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Run L-BFGS for up to ``max_iterations``, stopping once the relative loss decrease is at most ``tolerance``."""
    params, (loss, gradient) = initial_params, loss_and_gradient(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY)
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = loss_and_gradient(params + step_size * direction)
            if new_loss <= loss + _ENOUGH_DECREASE * step_size * _dot(
                gradient, direction
            ):
                break
            if (step_size := step_size / 2) < _LEAST_STEP:
                return params
        if _dot(direction, new_gradient - gradient) > 0:
            history.append((step_size * direction, new_gradient - gradient))
        params = params + step_size * direction
        decrease = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if decrease <= tolerance * abs(loss):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, _dot(gradient, gradient) ** 0.5)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, result) / _dot(step, grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for step, grad_delta in history:
        result += (
            alphas.pop() - _dot(grad_delta, result) / _dot(step, grad_delta)
        ) * step
    return result


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    # Avoid BLAS, whose rounding depends on the number of threads.
    return float((a * b).sum())
