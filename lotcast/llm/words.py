"""Vectorized word tokenization of text batches into flat arrays, and rolling hashes over arbitrary ranges."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotcast.llm.blocks import flatten_bytes, from_flat_bytes, compute_prefix_sums

# Word separator sets: whitespace only, or all non-alphanumeric ASCII characters.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15


def flatten_with_terminator(
    texts: pa.Array, suffix: str
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`~lotcast.llm.blocks.flatten_bytes`, but append ``suffix`` to each text to delimit adjacent texts."""
    return flatten_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(suffix, texts.type)
        )
    )


class TokenizedTexts:
    """A batch of texts tokenized into words, with ASCII letters lowercased and words indexed across the whole batch.

    ``joined`` holds each word followed by a single space, with word ``i`` starting at offset ``starts[i]``. Text ``t``
    spans the word indices from ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        data, offsets = flatten_with_terminator(texts, " ")
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        normalized = np.frombuffer(
            data.tobytes().translate(translation_table), np.uint8
        )
        is_word_byte = normalized != _SPACE
        follows_word_byte = np.roll(is_word_byte, 1)
        word_starts, word_ends = (
            np.flatnonzero(is_word_byte != follows_word_byte).reshape(-1, 2).T
        )
        self.joined = normalized[is_word_byte | follows_word_byte].tobytes()
        self.starts = compute_prefix_sums(word_ends - word_starts + 1)
        self.first = np.searchsorted(word_starts, offsets)
        self.counts = np.diff(self.first)

    def strings(self) -> pa.Array:
        """Return all words in order as an Arrow string array."""
        return from_flat_bytes(
            self.joined.translate(None, b" "),
            self.starts - np.arange(len(self.starts)),
            pa.string(),
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.first[1:], self.counts) - np.arange(self.first[-1])

    def phrase(self, word_index: int, num_words: int) -> bytes:
        """Return the space-separated n-gram of ``num_words`` words starting at ``word_index``."""
        return self.joined[
            self.starts[word_index] : self.starts[word_index + num_words] - 1
        ]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix each polynomial hash down to 40 bits, leaving room to pack a text index into the same integer."""
    return ((hashes ^ hashes >> 32) * np.uint64(0xBF58476D1CE4E5B9) >> 24).astype(
        np.int64
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a hash of each string, finalized with :func:`mix_hashes`."""
    data, offsets = flatten_bytes(strings)
    return mix_hashes(RollingHash(data).of(offsets[:-1], offsets[1:]))


class RollingHash:
    """A polynomial rolling hash modulo 2**64 that hashes any range of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = compute_prefix_sums(
            self._powers(_HASH_BASE, len(values)) * values.astype(np.uint64)
        )
        self._inverses = self._powers(pow(_HASH_BASE, -1, 1 << 64), len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open range ``[starts[i], ends[i])``."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), count))
