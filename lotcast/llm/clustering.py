"""Centroid clustering of embeddings in whole numbers, so that the result is the same on any cluster.

The operators take rows with a ``vector`` of integers, as :func:`~lotcast.llm.vectors.on_grid` makes them. A round is
one pass: each task finds its vectors' nearest centroids and adds them up, and only those sums are shuffled. So a
cluster, or one repeated vector, may hold any share of the rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from lotcast.llm.blocks import to_struct_array
from lotcast.llm.corpus import with_struct_fields
from lotcast.llm.matrix_sums import aggregate_matrix
from lotcast.llm.nearest_centroid import find_nearest_centroids
from lotcast.llm.vectors import to_matrix, scatter_to_rows

# All centroids are broadcast, at 8 bytes a component.
MAX_CENTROID_COMPONENTS = 1 << 24

_VECTOR_SQL = "CAST(vector AS ARRAY<BIGINT>)"


def fit_centroids(
    rows: DataFrame, dimension: int, clusters: int = 16, rounds: int = 3, seed: int = 1
) -> np.ndarray:
    """The centroids, a row each, of all vectors with ``dimension`` components and no null. Others are ignored.

    They start as the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order; a null id is written as
    nothing, and among equal ids the smaller vector comes first. Each round moves every centroid to the mean of its
    vectors, rounded down, and one without vectors stays. Repeated rows each count. With fewer vectors than
    ``clusters`` there is a centroid per vector, so an empty table gives none.
    """
    if not 0 < clusters * dimension <= MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"The centroids together take 1 to {MAX_CENTROID_COMPONENTS} components."
        )
    vectors = rows.selectExpr("vec_id", f"{_VECTOR_SQL} AS vector")
    whole = vectors.filter(
        f"size(vector) = {dimension} AND NOT exists(vector, component -> component IS NULL)"
    )
    draw = expr(f"sha2('{seed}:' || coalesce(string(vec_id), ''), 256) AS draw")
    starts = (
        whole.select(draw, "vector").orderBy("draw", "vector").limit(clusters).collect()
    )
    centroids = np.array([start.vector for start in starts], np.int64).reshape(
        -1, dimension
    )
    return refine_centroids(rows, centroids, rounds)


def refine_centroids(rows: DataFrame, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """Do more rounds of :func:`fit_centroids` from these centroids, on the same rows or on a corpus that has changed.

    Every cluster keeps its number. Once a round moves nothing no later one would, so those passes are spared, and a
    large number of ``rounds`` runs until the centroids rest. On an empty table they all stay.
    """
    vectors = rows.selectExpr(f"{_VECTOR_SQL} AS vector")
    for _ in range(rounds if len(centroids) else 0):
        centroids, before = _update_centroids(vectors, centroids), centroids
        if np.array_equal(centroids, before):
            break
    return centroids


def assign_clusters(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster``, the number of the nearest centroid, and the squared ``distance`` to it, without a shuffle.

    Of equally near centroids the first wins. Both are null for a vector that is null, holds a null or has another
    dimension, and if there are no centroids. Columns of these two names are replaced; all others, and all rows, stay.
    A vector of over 1.5e9 in length is an error, as its distances wouldn't fit a BIGINT.
    """
    if not len(centroids):
        return rows.withColumns(
            {"cluster": lit(None).cast("int"), "distance": lit(None).cast("long")}
        )
    shared = rows.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("cluster INT, distance BIGINT")
    def search(vectors: pa.Array) -> pa.Array:
        usable, matrix = to_matrix(vectors, shared.value.shape[1])
        nearest = find_nearest_centroids(matrix, shared.value)
        return scatter_to_rows(
            usable,
            to_struct_array(
                cluster=nearest.centroid.astype(np.int32), distance=nearest.distance
            ),
        )

    return with_struct_fields(rows, search(expr(_VECTOR_SQL)), "cluster", "distance")


def describe_clusters(assigned: DataFrame) -> DataFrame:
    """Sum up each cluster of :func:`assign_clusters`, and name two vectors by which to judge it.

    Gives ``size``, ``mean_distance`` and ``max_distance`` (both squared), the ``typical_id`` of the vector nearest to
    the centroid and the ``outlier_id`` of the furthest. On a tie the smaller id wins, null being the smallest. Repeats
    each count, rows without a cluster don't, and an empty table gives no rows. A task sends one row per cluster.
    """
    return (
        assigned.filter("cluster IS NOT NULL")
        .groupBy("cluster")
        .agg(
            expr("count(*) AS size"),
            expr("avg(distance) AS mean_distance"),
            expr("max(distance) AS max_distance"),
            expr("min(struct(distance, vec_id)).vec_id AS typical_id"),
            expr("min(struct(-distance, vec_id)).vec_id AS outlier_id"),
        )
    )


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    shared, (clusters, dimension) = (
        vectors.sparkSession.sparkContext.broadcast(centroids),
        centroids.shape,
    )

    def add(sums: np.ndarray, batch: pa.Array) -> None:
        _, matrix = to_matrix(batch, dimension)
        cluster = find_nearest_centroids(matrix, shared.value).centroid
        order = np.argsort(cluster)
        found, first, size = np.unique(
            cluster[order], return_index=True, return_counts=True
        )
        sums[found] += np.column_stack([size, np.add.reduceat(matrix[order], first)])

    sizes, totals = np.hsplit(
        aggregate_matrix(vectors, (clusters, 1 + dimension), np.int64, add), [1]
    )
    shared.destroy()
    return np.where(sizes, totals // np.maximum(sizes, 1), centroids)
