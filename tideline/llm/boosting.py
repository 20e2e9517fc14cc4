"""Gradient-boosted trees for a yes-or-no label (Friedman, 2001), small enough to run inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tideline.llm.optimize import sigmoid

_NUM_BINS = 32
_SAMPLE_FRACTION = 0.3


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row, in which node n has the children 2n and 2n + 1 and the root is 1.

    A case goes right if its feature exceeds the threshold. ``values`` are the leaves' shares of the log-odds.
    """

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def log_odds(self, cases: np.ndarray) -> np.ndarray:
        """The score of each row of ``cases``."""
        flat = cases.ravel()
        starts = np.arange(len(cases)) * cases.shape[1]
        scores = np.zeros(len(cases))
        for features, thresholds, values in zip(
            self.features, self.thresholds, self.values
        ):
            nodes = np.ones(len(cases), np.int64)
            for _ in range(len(features).bit_length() - 1):
                nodes += nodes + (
                    flat.take(starts + features.take(nodes)) > thresholds.take(nodes)
                )
            scores += values.take(nodes - len(features))
        return scores


def fit(
    cases: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 100,
    depth: int = 5,
    rate: float = 0.2,
    feature_share: float = 0.3,
    seed: int = 0,
) -> TreeEnsemble:
    """Grow each tree level by level on histograms of the logistic loss's gradients, over a random share of features."""
    cuts = np.quantile(cases, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower").T
    binned = np.stack(
        [np.searchsorted(cut, feature) for cut, feature in zip(cuts, cases.T)]
    ).astype(np.uint8)
    shape = (n_trees, 1 << depth)
    random = np.random.default_rng(seed)
    trees = TreeEnsemble(
        np.zeros(shape, np.int64), np.zeros(shape, cases.dtype), np.zeros(shape)
    )
    scores = np.zeros(len(cases))
    every_case = np.arange(len(cases))
    for tree in range(n_trees):
        chance = sigmoid(scores)
        slopes, curvatures = labels - chance, chance * (1 - chance)
        tried = random.permutation(len(cuts))[
            : max(1, round(feature_share * len(cuts)))
        ]
        # Splits are chosen on a weighted draw that favours the cases still badly fitted (Ke et al., 2017).
        odds = np.minimum(
            1,
            _SAMPLE_FRACTION
            * (np.abs(slopes) + 1e-12)
            / (np.abs(slopes).mean() + 1e-12),
        )
        drawn = np.flatnonzero(random.random(len(cases)) < odds)
        bins, weighted = binned[np.ix_(tried, drawn)], [
            values[drawn] / odds[drawn] for values in (slopes, curvatures)
        ]
        nodes = np.zeros(len(cases), np.int64)
        for level in range(depth):
            width, cells = 1 << level, nodes[drawn] * _NUM_BINS
            gains = np.hstack(
                [_split_gains(cells + feature, *weighted, width) for feature in bins]
            )
            place, cut = np.divmod(gains.argmax(axis=1), _NUM_BINS)
            trees.features[tree, width : 2 * width] = tried[place]
            trees.thresholds[tree, width : 2 * width] = cuts[tried[place], cut]
            nodes = 2 * nodes + (binned[tried[place][nodes], every_case] > cut[nodes])
        sums = [
            np.bincount(nodes, weights, shape[1]) for weights in (slopes, curvatures)
        ]
        trees.values[tree] = rate * sums[0] / (sums[1] + 1)
        scores += trees.values[tree, nodes]
    return trees


def _split_gains(
    cells: np.ndarray, slopes: np.ndarray, curvatures: np.ndarray, n_nodes: int
) -> np.ndarray:
    """For each node and bin of one feature, how good it is to split after that bin."""
    slope, curvature = (
        np.bincount(cells, weights, n_nodes * _NUM_BINS)
        .reshape(n_nodes, _NUM_BINS)
        .cumsum(axis=1)
        for weights in (slopes, curvatures)
    )
    return slope**2 / (curvature + 1) + (slope[:, -1:] - slope) ** 2 / (
        curvature[:, -1:] - curvature + 1
    )
