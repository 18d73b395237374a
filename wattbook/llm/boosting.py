"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wattbook.llm.arrays import sigmoid

_SCORING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    l2: float = 1.0
    min_leaf_weight: float = 0.2


@dataclass(frozen=True)
class Forest:
    """A tree ensemble as flat node arrays. A row goes to `left + 1` if its `feature` exceeds `threshold`, else `left`.

    A leaf points to itself and has an infinite threshold, so traversal takes the same number of steps for every row.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        margins = np.full(len(features), self.bias)
        for start in range(0, len(features), _SCORING_BATCH_SIZE):
            batch = features[start : start + _SCORING_BATCH_SIZE]
            nodes = np.tile(self.roots, (len(batch), 1))
            for _ in range(self.depth):
                nodes = self.left[nodes] + (
                    np.take_along_axis(batch, self.feature[nodes], axis=1)
                    > self.threshold[nodes]
                )
            margins[start : start + len(batch)] += self.value[nodes].sum(axis=1)
        return sigmoid(margins)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    config=BoostingConfig(),
) -> Forest:
    """Fit boosted trees by minimizing logistic loss with Newton steps on feature histograms.

    `constraints` holds one monotonic constraint per feature: the predicted probability is non-decreasing for 1 and
    non-increasing for -1. With no training rows, the model always predicts 0.5.
    """
    quantile_levels = np.linspace(0, 1, config.bins)
    quantiles = [
        np.unique(np.quantile(column, quantile_levels)) if len(column) else column
        for column in features.T
    ]
    thresholds = [(values[:-1] + values[1:]) / 2 for values in quantiles]
    binned = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, features.T)
        ],
        axis=1,
    )
    flat_bins = binned + np.arange(len(constraints)) * config.bins
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    nodes = []
    roots = []

    for _ in range(config.trees):
        probabilities = sigmoid(margins)
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        roots.append(len(nodes))
        nodes.append(None)
        stack = [(roots[-1], np.arange(len(labels)), 0, (-np.inf, np.inf))]
        while stack:
            node, row_indices, depth, bounds = stack.pop()
            grad_hess = gradients[row_indices], hessians[row_indices]
            split = (
                _find_best_split(
                    flat_bins[row_indices], *grad_hess, constraints, bounds, config
                )
                if depth < config.depth
                else None
            )
            if split is None:
                value = config.learning_rate * _leaf_value(
                    grad_hess[0].sum(), grad_hess[1].sum(), bounds, config
                )
                nodes[node] = (0, np.inf, node, value)
                margins[row_indices] += value
                continue
            feature, split_bin, (left_bounds, right_bounds) = split
            nodes[node] = (feature, thresholds[feature][split_bin], len(nodes), 0.0)
            goes_right = binned[row_indices, feature] > split_bin
            stack.append((len(nodes), row_indices[~goes_right], depth + 1, left_bounds))
            stack.append(
                (len(nodes) + 1, row_indices[goes_right], depth + 1, right_bounds)
            )
            nodes += [None, None]
    return Forest(*map(np.array, zip(*nodes)), np.array(roots), config.depth, bias)


def _leaf_value(gradient, hessian, bounds: tuple[float, float], config: BoostingConfig):
    return np.clip(-gradient / (hessian + config.l2), *bounds)


def _find_best_split(
    flat_bins, gradients, hessians, constraints, bounds, config: BoostingConfig
) -> tuple | None:
    """Return the best split's feature, last left bin and child value bounds, or None if no valid split reduces loss.

    For a constrained feature, the child values must satisfy the monotonic constraint, and their midpoint then bounds
    both subtrees. This enforces monotonicity across the whole tree, not only at this node.
    """

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_bins.ravel(),
            np.repeat(values, len(constraints)),
            len(constraints) * config.bins,
        )
        return histogram.reshape(len(constraints), -1).cumsum(axis=1)

    def evaluate_leaf(
        gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        value = _leaf_value(gradient, hessian, bounds, config)
        return value, -value * (gradient + value * (hessian + config.l2) / 2)

    left_gradient = cumulative_histogram(gradients)
    left_hessian = cumulative_histogram(hessians)
    total_gradient = left_gradient[:, -1:]
    total_hessian = left_hessian[:, -1:]
    (left_value, left_gain), (right_value, right_gain) = (
        evaluate_leaf(left_gradient, left_hessian),
        evaluate_leaf(total_gradient - left_gradient, total_hessian - left_hessian),
    )
    is_valid = (
        np.minimum(left_hessian, total_hessian - left_hessian) > config.min_leaf_weight
    )
    is_valid &= np.array(constraints)[:, None] * (right_value - left_value) >= 0
    gain = np.where(
        is_valid,
        left_gain + right_gain - evaluate_leaf(total_gradient, total_hessian)[1],
        0,
    )
    best = np.unravel_index(gain.argmax(), gain.shape)
    if gain[best] <= 1e-9:
        return None
    midpoint = (left_value[best] + right_value[best]) / 2
    lower = (bounds[0], midpoint)
    upper = (midpoint, bounds[1])
    return (
        *best,
        {1: (lower, upper), 0: (bounds, bounds), -1: (upper, lower)}[
            constraints[best[0]]
        ],
    )
