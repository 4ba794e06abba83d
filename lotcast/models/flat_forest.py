"""Vectorized batch scoring for large random forests.

Spark ML scores one row at a time against all trees, whose nodes are objects scattered across the heap. This module
stores the nodes in a few flat arrays and traverses one tree at a time for a whole batch, so the tree stays in the CPU
cache. Predictions are bit-identical to Spark ML's.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Pickle the scoring code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 5_000


class FlatForest(NamedTuple):
    """A forest stored as flat node arrays, broadcast once and reused across queries."""

    nodes: Broadcast

    @classmethod
    def of(cls, nodes_df: DataFrame) -> "FlatForest":
        """Build a flat forest from the ``data`` table of a saved Spark ML forest. All splits must be continuous."""
        fields = [
            f"nodeData.{name}"
            for name in (
                "id",
                "prediction",
                "leftChild",
                "rightChild",
                "split.featureIndex",
            )
        ]
        table = nodes_df.selectExpr(
            "treeID", *fields, "get(nodeData.split.leftCategoriesOrThreshold, 0)"
        ).toArrow()
        columns = table.sort_by([("treeID", "ascending"), ("id", "ascending")]).columns
        return cls(
            nodes_df.sparkSession.sparkContext.broadcast(
                _build_node_arrays(*(c.to_numpy() for c in columns))
            )
        )

    def prediction(self, features: Column, flag_index: Column) -> Column:
        """Return a column with the mean prediction across trees, or null where the ``features`` array is null.

        One-hot flags follow the numeric features, and ``flag_index`` identifies the flag that is set.
        """
        nodes_bc = self.nodes

        @arrow_udf("double")
        def predict(features: pa.Array, flag_indices: pa.Array) -> pa.Array:
            is_valid = features.is_valid().to_numpy(zero_copy_only=False)
            preds = np.zeros(len(features))
            if is_valid.any():
                matrix = (
                    features.flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(is_valid.sum(), -1)
                )
                flags = flag_indices.fill_null(-1).to_numpy()[is_valid]
                slices = (
                    slice(start, start + _ROWS_PER_BATCH)
                    for start in range(0, len(flags), _ROWS_PER_BATCH)
                )
                preds[is_valid] = np.concatenate(
                    [
                        _traverse_trees(matrix[s], flags[s], **nodes_bc.value)
                        for s in slices
                    ]
                )
            return pa.array(preds, mask=~is_valid)

        return predict(features, flag_index)


def _build_node_arrays(*columns: np.ndarray) -> dict:
    """Build the traversal arrays, reindexing nodes so roots come first and each right child follows its left sibling.

    A value's *rank* is the number of its feature's ``bounds`` below it. The next node is ``(step + rank) >> bits``,
    using the current node's step and the rank of its split feature. Ranks above the node's threshold carry into the
    high bits, which selects the right child. Leaves point to themselves.
    """
    tree_ids, _, means, lefts, rights, feature_indices, thresholds = columns
    roots = np.flatnonzero(np.diff(tree_ids, prepend=-1))
    splits = np.flatnonzero(lefts >= 0)
    children = (
        np.column_stack([lefts[splits], rights[splits]]) + roots[tree_ids[splits], None]
    )
    order = np.concatenate([roots, children.ravel()])
    left_child = len(roots) + 2 * np.arange(len(splits))

    bounds = {}
    split_features = np.zeros(len(order), np.intp)
    threshold_ranks = np.zeros(len(order), np.intp)
    for position, feature_idx in enumerate(np.unique(feature_indices[splits]).tolist()):
        feature_splits = splits[feature_indices[splits] == feature_idx]
        bounds[feature_idx], threshold_ranks[feature_splits] = np.unique(
            thresholds[feature_splits], return_inverse=True
        )
        split_features[feature_splits] = position
    bits = max(map(len, bounds.values()), default=0).bit_length()
    steps = order.argsort() << bits
    steps[splits] = (left_child << bits) + (1 << bits) - 1 - threshold_ranks[splits]

    depths, frontier = np.zeros(len(roots), np.intp), roots
    while len(frontier := frontier[lefts[frontier] >= 0]):
        depths[np.unique(tree_ids[frontier])] += 1
        frontier = np.concatenate(
            [
                child_ids[frontier] + roots[tree_ids[frontier]]
                for child_ids in (lefts, rights)
            ]
        )
    nodes = {
        "tested": split_features[order],
        "steps": steps[order],
        "means": means[order],
    }
    return nodes | {"bounds": bounds, "bits": bits, "depths": depths.tolist()}


def _traverse_trees(
    features: np.ndarray,
    flag_indices: np.ndarray,
    tested: np.ndarray,
    steps: np.ndarray,
    means: np.ndarray,
    bounds: dict[int, np.ndarray],
    bits: int,
    depths: list[int],
) -> np.ndarray:
    """Return each row's mean prediction, summing the trees in the same order as Spark ML."""
    row_count, flag_offset = features.shape
    ranks = np.empty((row_count, len(bounds)), np.min_scalar_type(1 << bits))
    for position, (feature, thresholds) in enumerate(bounds.items()):
        values = (
            features[:, feature]
            if feature < flag_offset
            else (flag_indices == feature - flag_offset).astype(float)
        )
        ranks[:, position] = thresholds.searchsorted(values)
    row_offsets = np.arange(row_count) * len(bounds)
    prediction_sum = np.zeros(row_count)
    for root, depth in enumerate(depths):
        nodes = np.full(row_count, root)
        for _ in range(depth):
            rank_indices = tested.take(nodes, mode="wrap")
            rank_indices += row_offsets
            nodes = steps.take(nodes, mode="wrap")
            nodes += ranks.take(rank_indices, mode="wrap")
            nodes >>= bits
        prediction_sum += means.take(nodes)
    return prediction_sum / len(depths)
