"""A factorisation machine for binary classification (Rendle, 2010).

Every feature has a weight and a short vector of latent factors. Each pairwise interaction is weighted by the dot
product of the two features' factors. Pairs are never enumerated, since for each factor ``v``::

    sum over i < j of v[i] x[i] v[j] x[j]  =  ((sum of v[i] x[i])**2 - sum of (v[i] x[i])**2) / 2

The cost per row is therefore linear in its number of non-zero features. The parameters form one matrix with a row per
feature: the weight, followed by the factors. A feature present in every row serves as the intercept.
"""

from typing import NamedTuple

import numpy as np

from lotcast.llm.blocks import compute_prefix_sums

BATCH_SIZE = 64

_FACTOR_INIT_SCALE = 0.02
_INITIAL_ACCUMULATOR = 0.1


class FeatureRows(NamedTuple):
    """Non-empty sparse rows in CSR format. Row ``r`` holds the entries from ``bounds[r]`` up to ``bounds[r + 1]``."""

    bounds: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def take(self, indices: np.ndarray) -> "FeatureRows":
        """Return the rows at ``indices``, in that order."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        bounds = compute_prefix_sums(sizes)
        entry_idx = np.repeat(self.bounds[indices] - bounds[:-1], sizes) + np.arange(
            bounds[-1]
        )
        return FeatureRows(bounds, self.feature[entry_idx], self.value[entry_idx])


def untrained(num_features: int, rank: int, seed: int) -> np.ndarray:
    """Initialise parameters with zero weights and small random factors, since zero factors would have no gradient."""
    factors = np.random.default_rng(seed).normal(
        0, _FACTOR_INIT_SCALE, (num_features, rank)
    )
    return np.insert(factors, 0, 0, axis=1).astype(np.float32)


def predict_proba(parameters: np.ndarray, rows: FeatureRows) -> np.ndarray:
    """Return each row's predicted probability of label 1."""
    return _forward(parameters, rows)[0]


def compute_shapley_values(parameters: np.ndarray, rows: FeatureRows) -> np.ndarray:
    """Return each entry's contribution to its row's log odds: its linear term plus half of each of its interactions.

    This is its Shapley value against an all-zero baseline. The identity in the module docstring keeps it linear-time.
    """
    _, terms, sums = _forward(parameters, rows)
    other_sums = np.repeat(sums, np.diff(rows.bounds), axis=0) - terms
    return terms[:, 0] + np.vecdot(terms[:, 1:], other_sums[:, 1:]) / 2


def gradient(
    parameters: np.ndarray, rows: FeatureRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features present in ``rows`` and the gradient of the negative log-likelihood for their parameters."""
    probabilities, terms, sums = _forward(parameters, rows)
    row_idx = np.repeat(np.arange(len(labels)), np.diff(rows.bounds))
    entry_grads = sums[row_idx] - terms
    entry_grads[:, 0] = 1
    entry_grads *= ((probabilities - labels)[row_idx] * rows.value)[:, None]
    order = np.argsort(rows.feature, kind="stable")
    offsets = np.flatnonzero(np.diff(rows.feature[order], prepend=-1))
    return rows.feature[order[offsets]], np.add.reduceat(entry_grads[order], offsets)


def train_adagrad(
    parameters: np.ndarray,
    rows: FeatureRows,
    labels: np.ndarray,
    epochs: int,
    learning_rate: float,
    l2_penalty: float,
) -> np.ndarray:
    """Train a copy of the parameters with mini-batch AdaGrad. The rows must already be in random order."""
    parameters, sum_sq_grads = parameters.copy(), np.full_like(
        parameters, _INITIAL_ACCUMULATOR
    )
    batches = np.array_split(np.arange(len(labels)), -(-len(labels) // BATCH_SIZE))
    for batch in batches * epochs:
        active_features, grad = gradient(parameters, rows.take(batch), labels[batch])
        grad += l2_penalty * parameters[active_features]
        sum_sq_grads[active_features] += grad * grad
        parameters[active_features] -= (
            learning_rate * grad / np.sqrt(sum_sq_grads[active_features])
        )
    return parameters


def _forward(
    parameters: np.ndarray, rows: FeatureRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probabilities, the per-entry terms (value times feature parameters), and their sums per row."""
    terms = parameters.take(rows.feature, axis=0) * rows.value[:, None].astype(float)
    sums = np.add.reduceat(terms, rows.bounds[:-1])
    sum_squares = np.add.reduceat(
        np.vecdot(terms[:, 1:], terms[:, 1:]), rows.bounds[:-1]
    )
    logits = sums[:, 0] + (np.vecdot(sums[:, 1:], sums[:, 1:]) - sum_squares) / 2
    return 0.5 + 0.5 * np.tanh(logits / 2), terms, sums
