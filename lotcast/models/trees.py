"""NumPy regression trees for training and scoring many small per-site forests inside Spark tasks.

Spark ML fits one model per job, which suits a few large forests but not thousands of small ones.
"""

import math
from typing import NamedTuple

import numpy as np

from lotcast.models.settings import ForestSettings

LEAF = -1


class Trees(NamedTuple):
    """Multiple trees stored as flat node arrays; the first ``tree_count`` nodes are the roots.

    A row goes to ``left_child`` if its feature at index ``split_input`` is at most ``value``, otherwise to
    ``left_child + 1``. In a leaf, ``split_input`` is :data:`LEAF` and ``value`` is the prediction.
    """

    tree_count: int
    split_input: np.ndarray
    value: np.ndarray
    left_child: np.ndarray

    def votes(self, inputs: np.ndarray) -> np.ndarray:
        """Return each tree's prediction for each row of ``inputs``."""
        is_leaf = self.split_input == LEAF
        # Leaves point to themselves so all rows take the same steps. Scoring one tree at a time fits the CPU cache.
        left = np.where(is_leaf, np.arange(len(is_leaf)), self.left_child)
        thresholds = np.where(is_leaf, np.inf, self.value)
        flat_inputs = inputs.ravel()
        row_offsets = np.arange(len(inputs)) * inputs.shape[1]
        predictions = np.empty((len(inputs), self.tree_count))
        for tree in range(self.tree_count):
            node = np.full(len(inputs), tree)
            while not is_leaf.take(node).all():
                node = left.take(node) + (
                    flat_inputs.take(row_offsets + self.split_input.take(node))
                    > thresholds.take(node)
                )
            predictions[:, tree] = self.value.take(node)
        return predictions


def grow_trees(
    inputs: np.ndarray, labels: np.ndarray, settings: ForestSettings, tree_ids: range
) -> Trees:
    """Grow all trees level by level on bootstrap samples, choosing splits that minimize squared error.

    Each tree is deterministic given the seed and its ID, regardless of which other trees are in the batch.
    """
    (row_count, feature_count), max_bins = inputs.shape, settings.max_bins
    upper_bounds = np.array(
        [_compute_bin_bounds(column, max_bins) for column in inputs.T]
    )
    bins = np.array(list(map(np.searchsorted, upper_bounds, inputs.T)))
    varying_features = np.flatnonzero(bins.max(axis=1) > bins.min(axis=1))
    max_features = min(
        len(varying_features), math.ceil(settings.input_share * feature_count)
    )
    min_gain = max(settings.min_gain_share * labels.var(), 1e-12)

    rngs = [np.random.default_rng([settings.seed, tree_id]) for tree_id in tree_ids]
    bootstrap_counts = np.array(
        [rng.multinomial(row_count, np.full(row_count, 1 / row_count)) for rng in rngs]
    )
    node, row = np.nonzero(bootstrap_counts)
    weight = bootstrap_counts[node, row].astype(float)
    levels = []
    node_to_tree = np.arange(len(rngs))
    node_count = 0
    while level_width := len(node_to_tree):
        node_size = np.bincount(node, weight, level_width)
        node_mean = np.bincount(node, weight * labels[row], level_width) / node_size
        split_input = np.full(level_width, LEAF)
        split_bin = np.zeros(level_width, int)
        if len(levels) < settings.max_depth:
            is_active = node_size >= 2 * settings.min_leaf_rows
            node, row, weight = _filter_rows_by_node(is_active, node, row, weight)
            active_per_tree = zip(
                rngs,
                np.bincount(node_to_tree[is_active], minlength=len(rngs)),
                strict=True,
            )
            candidates = np.vstack(
                [
                    rng.permuted(np.tile(varying_features, (n, 1)), axis=1)[
                        :, :max_features
                    ]
                    for rng, n in active_per_tree
                ]
            )
            active_node = (is_active.cumsum() - 1)[node]
            residual = labels[row] - node_mean[node]
            gain, best_feature, best_bin = _find_best_splits(
                bins, settings, candidates, active_node, row, weight, residual
            )
            split_input[is_active], split_bin[is_active] = (
                np.where(gain >= min_gain, best_feature, LEAF),
                best_bin,
            )

        is_split = split_input != LEAF
        first_child = 2 * (is_split.cumsum() - 1)
        node_count += level_width
        value = np.where(is_split, upper_bounds[split_input, split_bin], node_mean)
        levels.append(
            (split_input, value, np.where(is_split, node_count + first_child, LEAF))
        )

        node, row, weight = _filter_rows_by_node(is_split, node, row, weight)
        node = first_child[node] + (
            bins.take((split_input * row_count)[node] + row) > split_bin[node]
        )
        node_to_tree = np.repeat(node_to_tree[is_split], 2)
    return Trees(
        len(rngs), *(np.concatenate(arrays) for arrays in zip(*levels, strict=True))
    )


def _filter_rows_by_node(
    node_mask: np.ndarray, node: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray]:
    """Filter ``node`` and ``arrays`` to the rows whose node is selected by ``node_mask``."""
    indices = np.flatnonzero(node_mask[node])
    return [values.take(indices) for values in (node, *arrays)]


def _find_best_splits(
    bins: np.ndarray,
    settings: ForestSettings,
    candidates: np.ndarray,
    node: np.ndarray,
    row: np.ndarray,
    weight: np.ndarray,
    residual: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split: its variance reduction, its feature and the last bin of the left child."""
    node_count = len(candidates)
    node_ids = np.arange(len(candidates))
    if not candidates.size:
        return (
            np.zeros(node_count),
            np.full(node_count, LEAF),
            np.zeros(node_count, int),
        )
    # Pack each row's weight and weighted residual into a complex number so one addition accumulates both.
    row_stats = weight + 1j * (weight * residual)
    node_size = np.bincount(node, weight, node_count)
    feature_gain = np.zeros((len(bins), node_count))
    split_bin = np.zeros((len(bins), node_count), int)
    best_gain = np.zeros(node_count)
    is_candidate = np.zeros((len(bins), node_count), bool)
    is_candidate[candidates, node_ids[:, None]] = True
    for feature in np.flatnonzero(is_candidate.any(axis=1)):
        # The histogram is bin-major, so each step is vectorized across nodes and covers only the bins in use.
        bin_offsets = bins[feature] * node_count
        last_bin = bins[feature].max()
        histogram = np.zeros((last_bin + 1, node_count), complex)
        np.add.at(
            histogram.ravel(), bin_offsets.take(row, mode="wrap") + node, row_stats
        )
        for bin_index in range(1, last_bin):
            histogram[bin_index] += histogram[bin_index - 1]
        left_size = histogram[:-1].real.copy()
        bin_gains = np.square(histogram[:-1].imag)
        right_size = node_size - left_size
        bin_gains *= np.minimum(left_size, right_size) >= settings.min_leaf_rows
        right_size *= left_size
        bin_gains /= np.maximum(right_size, 1, out=right_size)
        feature_gain[feature] = bin_gains.max(axis=0)
        to_update = np.flatnonzero(
            (feature_gain[feature] >= best_gain) & is_candidate[feature]
        )
        best_gain[to_update], split_bin[feature, to_update] = feature_gain[
            feature, to_update
        ], bin_gains[:, to_update].argmax(axis=0)
    best_feature = candidates[
        node_ids, feature_gain[candidates, node_ids[:, None]].argmax(axis=1)
    ]
    return best_gain, best_feature, split_bin[best_feature, node_ids]


def _compute_bin_bounds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return ``max_bins`` ascending upper bounds: the distinct values if they fit, otherwise quantiles."""
    bounds = np.unique(values)
    if len(bounds) > max_bins:
        # Rain and bookings are mostly 0, so exclude the minimum when computing quantiles.
        quantiles = np.quantile(
            values[values > bounds[0]], np.linspace(0, 1, max_bins)[1:], method="lower"
        )
        bounds = np.unique(np.append(quantiles, bounds[0]))
    return np.pad(bounds, (0, max_bins - len(bounds)), constant_values=np.inf)
