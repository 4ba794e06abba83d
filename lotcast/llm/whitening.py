"""Embedding whitening: a linear transform that decorrelates vector components and scales them to unit variance.

The operators take a DataFrame with a ``vector`` column of integer or floating-point arrays. Fitting makes two passes
over the data, one for the mean and one for the centred cross-products. Each task emits only its partial sums,
regardless of how many rows or duplicates it reads. The covariance matrix, whose size depends only on the dimension, is
eigendecomposed by :mod:`~lotcast.llm.qdwh`, and the resulting projection matrix is broadcast. :class:`Moments` from
separate loads can be merged, so a model can be updated incrementally without rescanning earlier loads.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc
from pyspark.sql.types import IntegralType

from lotcast.llm.matrix_sums import aggregate_matrix
from lotcast.llm.qdwh import compute_eigenpairs
from lotcast.llm.vectors import to_list_array, to_matrix, scatter_to_rows

# A covariance matrix of this dimension takes 128 MiB.
MAX_DIMENSION = 4_096

# Components with an explained variance ratio below this are treated as rounding error.
_MIN_EXPLAINED_VARIANCE = 1e-14


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a fit: the vector ``count``, element-wise ``totals`` and ``covariance`` matrix."""

    count: int
    totals: np.ndarray
    covariance: np.ndarray

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of both datasets (Chan, Golub and LeVeque, 1979). Dimensions must match."""
        if not (self.count and other.count):
            return self if self.count else other
        if len(self.totals) != len(other.totals):
            raise ValueError(
                f"Vectors of {len(self.totals)} and of {len(other.totals)} dimensions can't be merged."
            )
        count = self.count + other.count
        delta = other.totals / other.count - self.totals / self.count
        w_self = self.count / count
        w_other = other.count / count
        covariance = (
            w_self * self.covariance
            + w_other * other.covariance
            + w_self * w_other * np.outer(delta, delta)
        )
        return Moments(count, self.totals + other.totals, covariance)


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` vectors.

    ``components`` holds the principal components as unit-norm columns, and ``variances`` the variance along each.
    ``totals`` holds the element-wise sums, which are exact for integer vectors.
    """

    count: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        """The mean vector, which whitening maps to zero."""
        return self.totals / max(self.count, 1)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def projection(self) -> np.ndarray:
        """The projection matrix that whitens centred row vectors."""
        return self.components / np.sqrt(self.variances)


def fit_whitening(df: DataFrame, components: int | None = None) -> Whitening:
    """Fit a whitening model with all principal components, or the top ``components``, ordered by descending variance.

    Uses the population covariance. Vectors that are null, empty or contain a null or non-finite element are ignored, as
    are those whose length differs from the most common one (ties go to the shorter length). Rows are not deduplicated.
    Zero-variance directions are dropped, so an empty input or one of identical vectors yields no components. Components
    with equal variance form an arbitrary orthogonal basis of their eigenspace.
    """
    return fit_whitening_from_moments(compute_moments(df), components)


def compute_moments(df: DataFrame) -> Moments:
    """Compute the moments in two passes, ignoring invalid vectors as described in :func:`fit_whitening`."""
    vectors_df = df.select(_upcast_vector(df).alias("vector"))
    count, totals = _compute_count_and_sums(vectors_df)
    if len(totals) > MAX_DIMENSION:
        raise ValueError(
            f"Whitening takes vectors of at most {MAX_DIMENSION} dimensions."
        )
    return Moments(
        count,
        totals,
        _compute_covariance(vectors_df, totals / count) if count else np.zeros((0, 0)),
    )


def fit_whitening_from_moments(
    moments: Moments, components: int | None = None
) -> Whitening:
    """Fit a whitening model from precomputed moments without scanning the data. See :func:`fit_whitening`."""
    variances, eigenvectors = compute_eigenpairs(moments.covariance, components)
    total_variance = float(moments.covariance.trace())
    keep_mask = variances > _MIN_EXPLAINED_VARIANCE * total_variance
    return Whitening(
        moments.count,
        moments.totals,
        eigenvectors[:, keep_mask],
        variances[keep_mask],
        total_variance,
    )


def whiten(df: DataFrame, model: Whitening) -> DataFrame:
    """Add a ``whitened`` column with the centred vector's projection onto each component, in standard deviations.

    The result is null for vectors that fitting would ignore. An existing ``whitened`` column is replaced; all other
    columns and all rows are preserved. Requires no shuffle.
    """
    model_bc = df.sparkSession.sparkContext.broadcast((model.mean, model.projection))

    @arrow_udf("ARRAY<DOUBLE>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, projection = model_bc.value
        valid, matrix = to_matrix(vectors, len(mean))
        return scatter_to_rows(valid, to_list_array((matrix - mean) @ projection))

    return df.withColumn("whitened", project(_upcast_vector(df)))


def unwhiten(df: DataFrame, model: Whitening) -> DataFrame:
    """Add a ``restored`` column with the vector reconstructed from ``whitened``. Dropped components are not recovered.

    The result is null where ``whitened`` is null, non-finite or of a length other than the model's component count. An
    existing ``restored`` column is replaced; all other columns and all rows are preserved. Requires no shuffle.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(
        (model.mean, (model.components * np.sqrt(model.variances)).T)
    )

    @arrow_udf("ARRAY<DOUBLE>")
    def reconstruct(coordinates: pa.Array) -> pa.Array:
        mean, inverse_projection = model_bc.value
        valid, matrix = to_matrix(coordinates, len(inverse_projection))
        return scatter_to_rows(valid, to_list_array(matrix @ inverse_projection + mean))

    return df.withColumn("restored", reconstruct(col("whitened").cast("ARRAY<DOUBLE>")))


def compute_identity_error(df: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened data's covariance and the identity matrix.

    On the training data this is just rounding error; on new data it measures embedding drift. Returns 0 if the model
    has no components.
    """
    if not len(model.variances):
        return 0.0
    covariance = _compute_covariance(
        df.select(_upcast_vector(df).alias("vector")), model.mean, model.projection
    )
    return float(abs(covariance - np.eye(len(covariance))).max())


def _upcast_vector(df: DataFrame) -> Column:
    is_integral = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    return col("vector").cast("ARRAY<BIGINT>" if is_integral else "ARRAY<DOUBLE>")


def _compute_count_and_sums(df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the count and element-wise sums of the vectors with the most common length."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats_by_length = {}
        for batch in batches:
            for length in filter(
                None, pc.list_value_length(batch["vector"]).unique().to_pylist()
            ):
                (_, matrix), (count, totals) = to_matrix(
                    batch["vector"], length
                ), stats_by_length.get(length, (0, 0))
                stats_by_length[length] = (
                    count + len(matrix),
                    totals + matrix.sum(axis=0),
                )
        for count, totals in stats_by_length.values():
            yield pa.record_batch(
                {"count": [count], "totals": to_list_array(totals[None])}
            )

    sums = (
        df.mapInArrow(
            sum_partition,
            f"count BIGINT, totals {df.schema['vector'].dataType.simpleString()}",
        )
        .filter("count > 0")
        .selectExpr(
            "size(totals) AS length", "count", "posexplode(totals) AS (position, total)"
        )
        .groupBy("length", "position")
        .agg(F.sum("count").alias("vectors"), F.sum("total").alias("total"))
        .orderBy(desc("vectors"), "length", "position")
        .take(MAX_DIMENSION + 1)
    )
    return sums[0].vectors if sums else 0, np.array(
        [row.total for row in sums if row.length == sums[0].length]
    )


def _compute_covariance(
    df: DataFrame, centre: np.ndarray, projection: np.ndarray | None = None
) -> np.ndarray:
    """Compute the covariance of the vectors, after applying ``projection`` if given.

    ``centre`` is subtracted first to avoid catastrophic cancellation when the data has a large offset.
    """
    projection_bc = df.sparkSession.sparkContext.broadcast(projection)
    size = 1 + (len(centre) if projection is None else projection.shape[1])

    def accumulate(gram_matrix: np.ndarray, batch: pa.Array) -> None:
        centred = to_matrix(batch, len(centre))[1] - centre
        # Prepend a column of ones so the Gram matrix also accumulates the count and the sums.
        augmented = np.insert(
            centred if projection_bc.value is None else centred @ projection_bc.value,
            0,
            1,
            axis=1,
        )
        gram_matrix += augmented.T @ augmented

    moments = aggregate_matrix(df, (size, size), np.float64, accumulate)
    projection_bc.destroy()
    moments /= max(moments[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
