"""Aggregate a table of vectors into one matrix, with a shuffle size that is independent of the table size.

The matrix can be larger than an input file, so the input is coalesced to the cluster's parallelism and each task
aggregates many files. Partial matrices are shuffled as binary chunks, and each chunk is summed by a separate task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotcast.session import get_parallelism

CHUNK_CELLS = 1 << 13

_CHUNK_SCHEMA = "first_cell BIGINT, cells BINARY"


def aggregate_matrix(
    vectors: DataFrame,
    shape: tuple[int, int],
    dtype: type,
    accumulate: Callable[[np.ndarray, pa.Array], None],
) -> np.ndarray:
    """Add every batch of the ``vector`` column to a zero matrix using ``accumulate``, and return the result.

    All-zero chunks aren't shuffled. Integer sums are exact, and an overflow when merging partial sums raises an error.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(matrix, batch["vector"])
        for offset in range(0, matrix.size, CHUNK_CELLS):
            if (cells := matrix.ravel()[offset : offset + CHUNK_CELLS]).any():
                yield _serialize_chunk(offset, cells)

    def merge_chunks(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total, float_total = 0, 0.0
        for batch in batches:
            for chunk in batch["cells"]:
                cells = np.frombuffer(chunk.as_py(), dtype)
                total = total + cells
                float_total = float_total + cells
        if (
            np.issubdtype(dtype, np.integer)
            and abs(float_total).max() >= np.iinfo(dtype).max
        ):
            raise OverflowError("The vectors add up to more than a BIGINT can hold.")
        yield _serialize_chunk(key[0].as_py(), total)

    partial_sums = vectors.coalesce(get_parallelism(vectors.sparkSession)).mapInArrow(
        aggregate_partition, _CHUNK_SCHEMA
    )
    sums = (
        partial_sums.groupBy("first_cell")
        .applyInArrow(merge_chunks, _CHUNK_SCHEMA)
        .toArrow()
    )
    matrix = np.zeros(shape, dtype)
    for offset, chunk in zip(
        sums["first_cell"].to_pylist(), sums["cells"], strict=True
    ):
        matrix.ravel()[offset : offset + CHUNK_CELLS] = np.frombuffer(
            chunk.as_py(), dtype
        )
    return matrix


def _serialize_chunk(first_cell: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"first_cell": [first_cell], "cells": [cells.tobytes()]})
