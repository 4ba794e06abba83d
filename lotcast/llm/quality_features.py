"""Feature extraction for the quality classifier: hashed words, text statistics and hashed metadata.

Features are indexed in this order: the bias term, the knots of each statistic, the metadata slots, the word slots.
"""

import string

import numpy as np
import pyarrow as pa

from lotcast.llm.blocks import compute_prefix_sums
from lotcast.llm.factorisation_machine import FeatureRows
from lotcast.llm.words import (
    NON_ALPHANUMERIC,
    RollingHash,
    TokenizedTexts,
    mix_hashes,
    flatten_with_terminator,
)

# The fraction of a text's bytes in each of these classes is used as a statistic.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t\r",
    "line_feeds": b"\n",
    "stops": b".,",
    "symbols": string.punctuation.encode().translate(None, b".,"),
    "other_scripts": bytes(range(128, 256)),
}
STATISTICS = (
    *BYTE_CLASSES,
    "length",
    "words_per_byte",
    "top_word",
    "word_repeats",
    "phrase_repeats",
    "line_repeats",
)
PHRASE_WORDS = 4

# Statistics lie in [0, 1]. Interpolating the square root between the two nearest knots allows nonlinear effects.
NUM_KNOTS = 9
METADATA_SLOTS = 1 << 10
METADATA_OFFSET = 1 + NUM_KNOTS * len(STATISTICS)
WORD_OFFSET = METADATA_OFFSET + METADATA_SLOTS

# First feature index of each group used to explain a score.
FEATURE_GROUP_OFFSETS = {
    "constant": 0,
    **{name: 1 + NUM_KNOTS * index for index, name in enumerate(STATISTICS)},
    "metadata": METADATA_OFFSET,
    "words": WORD_OFFSET,
}

# The word count at which the "length" statistic equals 0.5.
REFERENCE_WORD_COUNT = 500

_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(BYTE_CLASSES.values())
            if code in members
        ),
        len(BYTE_CLASSES),
    )
    for code in range(256)
)


def extract_quality_features(
    texts: pa.Array, metadata: pa.Array, word_slots: int
) -> FeatureRows:
    """Return one sparse feature row per text. ``metadata`` holds a fixed-length list of hashes for each text.

    A word slot's value is the square root of its relative term frequency, so long and short texts are weighted equally.
    """
    words = TokenizedTexts(texts, NON_ALPHANUMERIC)
    text_ids = np.arange(len(texts))
    hasher = RollingHash(np.frombuffer(words.joined, np.uint8))
    word_hashes = mix_hashes(hasher.of(words.starts[:-1], words.starts[1:]))
    word_text_ids, slots, counts = _count_keys_per_text(
        words.text_numbers(), word_hashes % word_slots
    )

    scaled = np.sqrt(_compute_text_statistics(texts, words, hasher, word_hashes)) * (
        NUM_KNOTS - 1
    )
    lower = np.minimum(scaled.astype(int), NUM_KNOTS - 2)
    knot_ids = 1 + NUM_KNOTS * np.arange(len(STATISTICS)) + lower
    metadata_ids = (
        METADATA_OFFSET
        + metadata.flatten().to_numpy().reshape(len(texts), -1) % METADATA_SLOTS
    )
    fixed_ids = np.column_stack([0 * text_ids, knot_ids, knot_ids + 1, metadata_ids])
    fixed_values = np.column_stack(
        [
            np.ones(len(texts)),
            lower + 1 - scaled,
            scaled - lower,
            np.ones(metadata_ids.shape),
        ]
    )

    row_ids = np.concatenate([np.repeat(text_ids, fixed_ids.shape[1]), word_text_ids])
    feature_ids = np.concatenate(
        [fixed_ids.ravel(), WORD_OFFSET + slots], dtype=np.int32
    )
    values = np.concatenate(
        [fixed_values.ravel(), np.sqrt(counts / words.counts[word_text_ids])],
        dtype=np.float32,
    )
    order = np.argsort(row_ids, kind="stable")
    return FeatureRows(
        compute_prefix_sums(np.bincount(row_ids)), feature_ids[order], values[order]
    )


def _compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts, hasher: RollingHash, word_hashes: np.ndarray
) -> np.ndarray:
    """Return one row per text and one column per entry in :data:`STATISTICS`. A newline is appended to each text."""
    (data, offsets), num_texts = flatten_with_terminator(texts, "\n"), len(texts)
    sizes = np.diff(offsets)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    class_ratios = [
        np.add.reduceat(classes == i, offsets[:-1], dtype=int) / sizes
        for i in range(len(BYTE_CLASSES))
    ]

    word_text_ids = words.text_numbers()
    word_counts = _count_keys_per_text(word_text_ids, word_hashes)
    top_count = np.zeros(num_texts, int)
    np.maximum.at(top_count, word_counts[0], word_counts[2])
    phrase_starts = np.flatnonzero(words.remaining() >= PHRASE_WORDS)
    phrase_hashes = mix_hashes(
        hasher.of(
            words.starts[phrase_starts], words.starts[phrase_starts + PHRASE_WORDS]
        )
    )

    ends = np.flatnonzero(data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    starts, ends = starts[starts < ends], ends[starts < ends]
    line_text_ids = np.searchsorted(offsets, starts, side="right") - 1
    line_counts = _count_keys_per_text(
        line_text_ids, mix_hashes(RollingHash(data).of(starts, ends))
    )

    duplicate_ratios = [
        np.bincount(text_ids, counts - 1, num_texts)
        / np.maximum(np.bincount(text_ids, counts, num_texts), 1)
        for text_ids, _, counts in (
            word_counts,
            _count_keys_per_text(word_text_ids[phrase_starts], phrase_hashes),
            line_counts,
        )
    ]
    length = words.counts / (words.counts + REFERENCE_WORD_COUNT)
    top_word_ratio = top_count / np.maximum(words.counts, 1)
    return np.column_stack(
        [*class_ratios, length, words.counts / sizes, top_word_ratio, *duplicate_ratios]
    )


def _count_keys_per_text(
    text_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, key) pairs in sorted order, with their counts."""
    pairs, counts = np.unique(text_ids << 40 | keys, return_counts=True)
    return pairs >> 40, pairs & (1 << 40) - 1, counts
