"""Embedding column utilities: integer quantization in Spark, and Arrow batch to NumPy matrix conversion in tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform


def is_finite(vector_col: str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    return forall(
        vector_col, lambda x: coalesce(F.abs(x) < np.inf, lit(False))
    ).eqNullSafe(True)


def quantize(vector_col: str, scale: int, offset: int = 0) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x) + offset``, so sums are exact in any order."""
    return transform(vector_col, lambda x: floor(x.cast("double") * scale) + offset)


def to_matrix(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with exactly ``dimension`` components, all finite, and a matrix with those as rows."""
    valid_mask = pc.list_value_length(vectors).fill_null(-1).to_numpy() == dimension
    values = vectors.filter(valid_mask).flatten()
    shape = (valid_mask.sum(), dimension)
    finite_mask = (
        pc.is_finite(values)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
        .reshape(shape)
        .all(axis=1)
    )
    valid_mask[valid_mask] = finite_mask
    return valid_mask, values.fill_null(0).to_numpy().reshape(shape)[finite_mask]


def scatter_to_rows(valid_mask: np.ndarray, values: pa.Array) -> pa.Array:
    """Scatter results computed on a :func:`to_matrix` matrix back to the original rows. Invalid rows get null."""
    return values.take(pa.array(valid_mask.cumsum() - 1, mask=~valid_mask))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
