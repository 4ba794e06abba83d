"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

``P(level > k) = sigmoid(weights . x - thresholds[k])``: thresholds share one weight vector and increase with k.
"""

from typing import NamedTuple

import numpy as np

from lotcast.llm.adam import Adam

_NUM_ITERATIONS = 200
_INITIAL_LEARNING_RATE = 0.5


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.row, self.value * weights[self.column], self.height)


def predict_exceedance(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability that the level exceeds a threshold."""
    return 0.5 + 0.5 * np.tanh((scores - thresholds) / 2)


def fit_ordinal(
    features: SparseRows, levels: np.ndarray, num_features: int, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``num_features`` non-negative weights and the thresholds by penalised maximum likelihood.

    ``levels`` are zero-based, and every level must occur at least once.
    """
    cumulative_probs = np.bincount(levels).cumsum()[:-1] / len(levels)
    optimizer = Adam(
        np.concatenate(
            [np.zeros(num_features), np.log(cumulative_probs / (1 - cumulative_probs))]
        )
    )
    weights, thresholds = np.split(optimizer.parameters, [num_features])
    for step in range(_NUM_ITERATIONS):
        scores = features.times(weights)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_at_least = predict_exceedance(scores, bounds[levels])
        p_above = predict_exceedance(scores, bounds[levels + 1])
        # P(level) = p_at_least * (1 - p_above) * (1 - exp(-gap)), which avoids catastrophic cancellation.
        gap_grad = (1 / np.expm1(np.diff(bounds)))[levels]
        score_grad = p_above + p_at_least - 1
        weight_grad = (
            np.bincount(
                features.column, features.value * score_grad[features.row], num_features
            )
            + l2_penalty * weights
        )
        threshold_grad = (
            np.bincount(levels, -p_above - gap_grad)[:-1]
            + np.bincount(levels, 1 - p_at_least + gap_grad)[1:]
        )
        optimizer.step(
            np.concatenate([weight_grad, threshold_grad]),
            _INITIAL_LEARNING_RATE * (1 - step / _NUM_ITERATIONS),
        )
        np.maximum(weights, 0, out=weights)
        min_offsets = 1e-3 * np.arange(len(thresholds))
        thresholds[:] = np.maximum.accumulate(thresholds - min_offsets) + min_offsets
    return weights, thresholds
