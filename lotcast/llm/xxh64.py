"""Vectorized XXH64 over many byte ranges of one buffer, following the published xxHash specification.

For short inputs, the overhead of a library call far exceeds the cost of hashing. Ranges shorter than one XXH64 stripe
are therefore grouped by length and hashed with NumPy, and only the rest are passed to the ``xxhash`` library.
"""

from itertools import repeat

import numpy as np
import xxhash

_STRIPE_BYTES = 32

# The five primes of XXH64.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5


def hash_byte_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte range ``data[starts[i]:ends[i]]``."""
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    bucket_bounds = np.bincount(lengths, minlength=_STRIPE_BYTES + 1).cumsum()[:-1]
    *short_buckets, long_indices = np.split(
        np.argsort(lengths, kind="stable"), bucket_bounds
    )
    hashes = np.empty(len(starts), np.uint64)
    for length, indices in enumerate(short_buckets):
        if len(indices):
            hashes[indices] = _hash_short_inputs(data, starts[indices], length, seed)
    slices = map(
        data.__getitem__,
        map(slice, starts[long_indices].tolist(), ends[long_indices].tolist()),
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh64_intdigest, slices, repeat(seed)), np.uint64, len(long_indices)
    )
    return hashes


def _hash_short_inputs(
    data: bytes, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    def read_uint(offset: int, width: int) -> np.ndarray:
        strided_view = np.ndarray(
            len(data) - offset - width + 1, f"<u{width}", data, offset, strides=1
        )
        return strided_view[starts].astype(np.uint64, copy=False)

    state = np.full(len(starts), (seed + _PRIME_5 + length) % (1 << 64), np.uint64)
    for offset in range(0, length - 7, 8):
        lane = _rotate_left(read_uint(offset, 8) * _PRIME_2, 31) * _PRIME_1
        state = _rotate_left(state ^ lane, 27) * _PRIME_1 + _PRIME_4
    if length % 8 >= 4:
        state = (
            _rotate_left(state ^ read_uint(length - length % 8, 4) * _PRIME_1, 23)
            * _PRIME_2
            + _PRIME_3
        )
    for offset in range(length - length % 4, length):
        state = _rotate_left(state ^ read_uint(offset, 1) * _PRIME_5, 11) * _PRIME_1
    state = (state ^ state >> 33) * _PRIME_2
    state = (state ^ state >> 29) * _PRIME_3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
