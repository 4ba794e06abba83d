"""Helpers for vectorized text processing in size-bounded blocks.

A block ends at the first text that crosses its size limit, so task memory scales with the longest text, not the dataset.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 1 << 20

# Block size for operations that run once per distinct word in a block.
LARGE_BLOCK_BYTES = 4 << 20


def compute_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> list[slice]:
    """Return contiguous slices of ``texts`` of roughly ``block_bytes`` each."""
    sizes = pc.binary_length(texts).to_numpy()
    block_ids = (sizes.cumsum() - sizes) // block_bytes
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(texts)]
        )
    ]


def block_udf(
    func: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each block. The first argument must be a non-null text column."""

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        block_slices = compute_block_slices(columns[0], block_bytes)
        result = pa.concat_arrays(
            [
                func(*(column[block_slice] for column in columns))
                for block_slice in block_slices
            ]
        )
        release_memory()
        return result

    return arrow_udf(apply_in_blocks, return_type)


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise retain their peak memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def compute_prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums followed by the total."""
    return np.cumulative_sum(values, include_initial=True)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
