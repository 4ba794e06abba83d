"""Equal-average equal-variance nearest neighbour search (Lee and Chen, 1994; Baek, Jeon and Sung, 1997).

A vector decomposes into its projection onto (1, ..., 1) and a residual. Its *level* is the scalar projection,
``mean * sqrt(dimension)``, and its *deviation* is the residual's norm. The two are orthogonal, so for any two vectors::

    squared distance >= (difference of levels)**2 + (difference of deviations)**2

Centroids are sorted by level and scanned outward from the query vector's level. The search stops once the first term
alone exceeds the best distance so far, and prunes any centroid for which the sum does. Distances to the remaining
centroids use integer arithmetic, so the result is identical to a brute-force search.
"""

from typing import NamedTuple

import numpy as np

# Up to this squared norm, the squared distance between two vectors fits in 64 bits.
MAX_SQUARED_LENGTH = 2.3e18

# The bounds are floating-point. Relax them by far more than their rounding error so that ties are never pruned.
_ROUNDING_MARGIN = 1e-3


class NearestCentroidResult(NamedTuple):
    """Each vector's nearest ``centroid``, squared ``distance``, and number of distances computed (``measured``)."""

    centroid: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> NearestCentroidResult:
    """Run a vectorized nearest-centroid search over the rows of an integer matrix. Ties go to the lowest index."""
    level, deviation = _compute_level_and_deviation(vectors)
    centroid_level, centroid_deviation = _compute_level_and_deviation(centroids)
    level_order = np.argsort(centroid_level)
    sorted_levels = np.concatenate([[-np.inf], centroid_level[level_order], [np.inf]])
    upper = np.searchsorted(sorted_levels, level)
    lower = upper - 1

    best = NearestCentroidResult(*np.zeros((3, len(vectors)), np.int64))
    best.distance[:] = np.iinfo(np.int64).max
    rows = np.arange(len(vectors))
    while len(rows):
        gap_above, gap_below = (
            sorted_levels[upper[rows]] - level[rows],
            level[rows] - sorted_levels[lower[rows]],
        )
        gap, radius = (
            np.minimum(gap_above, gap_below),
            np.sqrt(best.distance[rows]) + _ROUNDING_MARGIN,
        )
        is_active = gap <= radius
        rows, gap, radius, upward = (
            values[is_active] for values in (rows, gap, radius, gap_above <= gap_below)
        )
        candidates = level_order[np.where(upward, upper[rows], lower[rows]) - 1]
        upper[rows] += upward
        lower[rows] -= ~upward
        within_bound = (
            np.hypot(gap, deviation[rows] - centroid_deviation[candidates]) <= radius
        )
        _update_nearest(
            vectors, centroids, rows[within_bound], candidates[within_bound], best
        )
    return best


def _compute_level_and_deviation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = vectors.mean(axis=1)
    centred = vectors - mean[:, None]
    level = mean * np.sqrt(vectors.shape[1])
    deviation = np.sqrt(np.vecdot(centred, centred))
    if (level**2 + deviation**2 > MAX_SQUARED_LENGTH).any():
        raise OverflowError(
            "A vector is so long that its squared distances don't fit a BIGINT."
        )
    return level, deviation


def _update_nearest(
    vectors: np.ndarray,
    centroids: np.ndarray,
    rows: np.ndarray,
    candidates: np.ndarray,
    best: NearestCentroidResult,
) -> None:
    difference = vectors[rows] - centroids[candidates]
    distance = np.vecdot(difference, difference)
    best_distance = best.distance[rows]
    is_better = (distance < best_distance) | (distance == best_distance) & (
        candidates < best.centroid[rows]
    )
    best.centroid[rows[is_better]], best.distance[rows[is_better]] = (
        candidates[is_better],
        distance[is_better],
    )
    best.measured[rows] += 1
