"""Jobs on a data directory's ``embeddings`` table (vec_id, embedding), each using its operator's default settings.

Clustering and whitening both quantize to 64 steps per unit, and skip vectors that are null or contain a null or
non-finite value. Given a ``model_dir``, a job fits once and saves the model there; later runs apply it to their input.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, get, lit

from lotcast.llm.clustering import assign_clusters, describe_clusters, fit_centroids
from lotcast.llm.corpus import read_table
from lotcast.llm.saved_models import load_or_fit_model
from lotcast.llm.vectors import to_matrix, scatter_to_rows, is_finite, quantize
from lotcast.llm.whitening import (
    Whitening,
    fit_whitening,
    compute_identity_error,
    whiten,
)
from lotcast.session import staged

QUANTIZATION_STEPS = 64
DIMENSION = 64
WHITENED_COMPONENTS = 32

# Keeps quantized values positive. Whitening subtracts the mean first, so the offset does not affect results.
QUANTIZATION_OFFSET = 1_000_000


@dataclass(frozen=True)
class Clustering:
    """The model saved by :func:`embedding_clusters`."""

    centroids: np.ndarray


def read_vectors(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """Read the finite embeddings as ``vec_id`` and a quantized integer ``vector``."""
    finite_df = read_table(spark, data_dir, "embeddings").filter(is_finite("embedding"))
    return finite_df.select(
        "vec_id", quantize("embedding", QUANTIZATION_STEPS, offset).alias("vector")
    )


def embedding_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign the 64-dimensional embeddings to 16 clusters, and report per-cluster and total inertia.

    Inertia is the sum of squared distances. ``centroid_sha256`` identifies a cluster's centroid across runs.
    """
    vectors = read_vectors(spark, data_dir)
    model = load_or_fit_model(
        spark,
        model_dir,
        Clustering,
        lambda: Clustering(fit_centroids(vectors, DIMENSION)),
    )
    centroids = model.centroids
    assignments = staged(assign_clusters(vectors, centroids).drop("vector")).filter(
        "cluster IS NOT NULL"
    )
    inertia_by_cluster = dict(assignments.groupBy("cluster").sum("distance").collect())
    inertias = [inertia_by_cluster.get(cluster, 0) for cluster in range(len(centroids))]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    return assignments.withColumns(
        {
            "cluster_inertia": get(lit(inertias).cast("ARRAY<BIGINT>"), "cluster"),
            "inertia": lit(sum(inertias)).cast("long"),
            "centroid_sha256": get(lit(digests).cast("ARRAY<STRING>"), "cluster"),
        }
    )


def embedding_cluster_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report each cluster's size and spread, with the embeddings nearest to and furthest from its centroid."""
    return describe_clusters(embedding_clusters(spark, data_dir, model_dir)).orderBy(
        "cluster"
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Whiten all embeddings and return their coordinates on the top 32 components, numbered from 1.

    ``n`` is the vector count, and ``deviation`` is exactly ``n**2`` times a vector's squared distance from the mean, or
    null on BIGINT overflow. ``explained`` is the component's explained variance ratio, and ``identity_error`` measures
    how far the output covariance is from the identity matrix. With a saved model, ``n`` and the mean come from its
    training data, and ``identity_error`` indicates how far the embeddings have drifted since.
    """
    vectors = read_vectors(spark, data_dir, QUANTIZATION_OFFSET)
    model = load_or_fit_model(
        spark, model_dir, Whitening, lambda: fit_whitening(vectors, WHITENED_COMPONENTS)
    )
    whitened_df = whiten(vectors, model).select(
        "vec_id", _compute_deviation(model).alias("deviation"), "whitened"
    )
    return whitened_df.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (position, whitened)"
    ).select(
        "vec_id",
        expr("position + 1 AS component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("ARRAY<DOUBLE>"), "position").alias(
            "explained"
        ),
        lit(compute_identity_error(vectors, model)).alias("identity_error"),
    )


def _compute_deviation(model: Whitening) -> Column:
    count, (floor_mean, remainder) = model.count, np.divmod(
        model.totals.astype(np.int64), max(model.count, 1)
    )

    @arrow_udf("BIGINT")
    def deviation_udf(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = to_matrix(vectors, len(remainder))
        exact, approx = (
            scale * (matrix - floor_mean) - remainder for scale in (count, float(count))
        )
        return scatter_to_rows(
            is_valid,
            pa.array(
                np.vecdot(exact, exact), mask=np.vecdot(approx, approx) >= 2.0**63
            ),
        )

    return deviation_udf("vector")
