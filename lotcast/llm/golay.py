"""Fuzzy hashing with the perfect binary Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a word and its 23
neighbours yields either one codeword or six. Two words within Hamming distance 2 share a neighbour, and therefore a
codeword.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build a table of six XOR masks per syndrome, each mapping a word's upper bits to a nearby codeword's index."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = np.array(
        [sum(masks) for weight in range(4) for masks in combinations(bit_masks, weight)]
    )
    error_by_syndrome = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    probes = np.array([0, *bit_masks])
    corrections = (
        probes
        ^ error_by_syndrome[
            np.arange(len(error_patterns))[:, None] ^ _compute_syndromes(probes)
        ]
    )
    return np.array(
        [np.resize(np.unique(row), 6) for row in corrections >> _CHECK_BITS], np.int16
    )


_CORRECTION_TABLE = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of each word's six nearby codewords. If there is only one, its index is repeated six times."""
    return (words >> _CHECK_BITS)[:, None] ^ _CORRECTION_TABLE[
        _compute_syndromes(words)
    ]
