"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized across sequences.

The tokens of all sequences are concatenated. State 0 is the background state, and each sequence is
implicitly preceded and followed by it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tideline.llm.batches import counts_to_offsets, segment_ids
from tideline.llm.optimize import minimize


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: emission ``weights[feature, state]`` and ``transitions[state, next_state]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely state sequences. Each column of ``features`` holds one token's feature ids.

        If a token's background emission score leads by more than its two transitions could make up, it is
        background on every optimal path. Such tokens are pruned, and Viterbi runs only on the spans between them.
        """
        scores = _scores(self.weights, features)
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        is_candidate = np.zeros(len(scores), bool)
        for state in range(1, len(transitions)):
            is_candidate |= scores[:, state] + max_gain[state] >= scores[:, 0]
        positions = np.flatnonzero(is_candidate)
        # Position plus sequence id differs by exactly 1 only for adjacent tokens in the same sequence.
        span_starts = np.flatnonzero(
            np.diff(positions + segment_ids(lengths)[positions], prepend=-2) != 1
        )
        states = np.zeros(len(scores), np.int64)
        states[positions] = viterbi_decode(
            scores[positions], np.diff(span_starts, append=len(positions)), transitions
        )
        return states


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring path for each sequence, given ``scores[token, state]``. Ties go to the lower state."""
    timesteps = _indices_by_timestep(lengths)
    trellis = scores.copy()
    for t, idx in enumerate(timesteps):
        trellis[idx] += (
            (trellis[idx - 1].T[:, :, None] + transitions[:, None]).max(axis=0)
            if t
            else transitions[0]
        )
    states = np.zeros(len(scores) + 1, np.int64)
    is_last = _last_token_mask(lengths)
    for idx in reversed(timesteps):
        next_states = np.where(is_last[idx], 0, states[idx + 1])
        states[idx] = (trellis[idx] + transitions.T[next_states]).argmax(axis=1)
    return states[:-1]


def fit(
    features: np.ndarray,
    states: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
    n_states: int,
    l2_penalty: float = 0.05,
    max_iter: int = 60,
) -> ChainModel:
    """Fit a CRF by maximising the log-likelihood of ``states`` minus ``l2_penalty`` times half the squared weights.

    Feature 0 is reserved for unknown features, and its weights are fixed at 0.
    """

    def unpack_params(flat_params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        params = flat_params.reshape(-1, n_states) * scales
        return params[:n_features], params[n_features:]

    def loss_and_gradient(flat_params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack_params(flat_params)
        scores = _scores(weights, features)
        loss, score_grad, transition_grad = negative_log_likelihood(
            scores, states, lengths, transitions
        )
        weight_grad = [
            np.bincount(features.ravel(), np.tile(row, len(features)), n_features)
            for row in score_grad.T
        ]
        params = np.vstack([weights, transitions])
        gradient = (
            np.vstack([np.column_stack(weight_grad), transition_grad])
            + penalties * params
        )
        return loss + (penalties * params**2).sum() / 2, (gradient * scales).ravel()

    counts = np.append(
        np.bincount(features.ravel(), minlength=n_features),
        np.full(n_states, len(states)),
    )
    # Precondition by frequency so that the loss has similar curvature for rare and common features.
    scales = ((1 + counts / 20) ** -0.25 * (np.arange(len(counts)) > 0))[:, None]
    # Regularize transitions more strongly: small transition weights let decoding prune most tokens.
    penalties = np.append(
        np.full(n_features, l2_penalty), np.full(n_states, 20 * l2_penalty)
    )[:, None]
    weights, transitions = unpack_params(
        minimize(loss_and_gradient, np.zeros(len(counts) * n_states), max_iter)
    )
    return ChainModel(weights.astype(np.float32), transitions.astype(np.float32))


def negative_log_likelihood(
    scores: np.ndarray, states: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its gradients with respect to the scores and transitions, using forward-backward."""
    timesteps = _indices_by_timestep(lengths)
    is_last = _last_token_mask(lengths)
    token_idx = np.arange(len(states))
    is_first = np.roll(is_last, 1)
    shifted = scores - scores.max(axis=1, keepdims=True)
    exp_emit = np.exp(shifted)
    exp_trans = np.exp(transitions)
    exp_emit[is_first] *= exp_trans[0]
    exp_emit[is_last] *= exp_trans[:, 0]
    forward = exp_emit.copy()
    backward = np.ones_like(exp_emit)
    scale = np.ones((len(exp_emit), 1))
    for t, idx in enumerate(timesteps):
        unnormalized = (
            (forward[idx - 1] @ exp_trans) * exp_emit[idx] if t else exp_emit[idx]
        )
        scale[idx] = unnormalized.sum(axis=1, keepdims=True)
        forward[idx] = unnormalized / scale[idx]
    for idx in reversed(timesteps[1:]):
        backward[idx - 1] = (backward[idx] * exp_emit[idx] / scale[idx]) @ exp_trans.T

    score_grad = forward * backward
    non_first = np.flatnonzero(~is_first)
    expected = exp_trans * np.einsum(
        "ti,tj->ij", forward[non_first - 1], (backward * exp_emit / scale)[non_first]
    )
    expected[0] += score_grad[is_first].sum(axis=0)
    expected[:, 0] += score_grad[is_last].sum(axis=0)
    observed = np.zeros_like(exp_trans)
    np.add.at(observed, (np.where(is_first, 0, np.roll(states, 1)), states), 1)
    np.add.at(observed, (states[is_last], 0), 1)
    score_grad[token_idx, states] -= 1
    return (
        np.log(scale).sum()
        - shifted[token_idx, states].sum()
        - (observed * transitions).sum(),
        score_grad,
        expected - observed,
    )


def _scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = np.zeros((features.shape[1], weights.shape[1]), weights.dtype)
    for feature_ids in features:
        scores += weights.take(feature_ids, axis=0)
    return scores


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep: the first token of every sequence, then the second, and so on."""
    starts = counts_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts[:count] + t for t, count in enumerate(active_counts.tolist())]


def _last_token_mask(lengths: np.ndarray) -> np.ndarray:
    return np.diff(segment_ids(lengths), append=len(lengths)) != 0
