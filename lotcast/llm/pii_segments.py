"""Vectorized candidate segment generation and feature extraction for the PII model, over a batch of texts.

Every token span within a line, up to the model's maximum length, is a candidate. Digits, capitalization, cue words and
spellings are used only as features, never as filters.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotcast.llm.blocks import from_flat_bytes, compute_prefix_sums
from lotcast.llm.pii_rules import LUHN_DOUBLES
from lotcast.llm.pii_tokens import (
    BLANK,
    CUE_IDS,
    DIGIT,
    LAST_PREFIX_CUE_ID,
    LINE_FEED,
    LOWER,
    NUMBER,
    SCRIPT,
    classify_bytes,
    find_token_bounds,
    extract_token_features,
)
from lotcast.llm.words import RollingHash, string_hashes, flatten_with_terminator

FEATURE_BITS = 22

_CUE_WINDOW = 4
_AFFIX_LENGTH = 4
_LEXICAL_TEMPLATE_OFFSET = 100


class Segments:
    """A tokenized batch of texts, with tokens indexed across the batch. A newline is appended to each text."""

    def __init__(self, texts: pa.Array):
        self._data, self._offsets = flatten_with_terminator(texts, "\n")
        classes = classify_bytes(self._data)
        self._starts, self._ends = find_token_bounds(self._data, classes)
        sizes = self._ends - self._starts
        encoded = from_flat_bytes(
            self._data[classes != BLANK], compute_prefix_sums(sizes), pa.string()
        ).dictionary_encode()
        self._distinct = encoded.dictionary
        self._spellings = encoded.indices.to_numpy()
        symbols, is_large = (
            feature[self._spellings]
            for feature in extract_token_features(encoded.dictionary)
        )
        # Most caseless scripts don't use spaces, so a missing space carries no signal there.
        uses_spaces = classes[self._starts] != SCRIPT
        self._symbols = symbols
        self._is_glued = (
            (self._starts == np.roll(self._ends, 1))
            & uses_spaces
            & np.roll(uses_spaces, 1)
        )
        self._digit_places = np.flatnonzero(classes == DIGIT)
        self.line_ends = np.flatnonzero(symbols == LINE_FEED)
        self._room = np.repeat(
            self.line_ends, np.diff(self.line_ends, prepend=-1)
        ) - np.arange(len(symbols))

        shapes, cues = symbols & 255, symbols >> 8
        self._announced = np.zeros_like(cues)
        cue_positions = np.flatnonzero(
            (cues > 0) & (cues <= LAST_PREFIX_CUE_ID) | (shapes == LINE_FEED)
        )
        for distance in range(_CUE_WINDOW, 0, -1):
            self._announced[np.minimum(cue_positions + distance, len(cues) - 1)] = cues[
                cue_positions
            ]

        self._exact = symbols + (
            np.where(shapes == NUMBER, np.minimum(sizes, 20), 0) << 12
        )
        self._outline, self._exact_outline = (
            RollingHash(2 * codes + self._is_glued) for codes in (symbols, self._exact)
        )
        self._large = compute_prefix_sums(is_large)
        self._plain = compute_prefix_sums(symbols == LOWER)
        self._blanks = compute_prefix_sums(~self._is_glued)
        digits = self._data[self._digit_places].astype(np.int64) - ord("0")
        is_odd = np.arange(len(digits)) % 2 == 1
        doubled = np.take(LUHN_DOUBLES, digits)
        self._luhn_sums = np.array(
            [
                compute_prefix_sums(np.where(mask, digits, doubled))
                for mask in (is_odd, ~is_odd)
            ]
        )

    def candidates(self, length: int) -> np.ndarray:
        """Return the start token indices of all candidates with ``length`` tokens."""
        return np.flatnonzero(self._room >= length)

    def alike_candidates(
        self, max_tokens: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each length with its candidates' start indices, their group IDs and one representative start per group.

        Candidates in a group have identical inputs to :meth:`features`, so each group only needs to be scored once.
        """
        symbols = self._symbols.astype(np.int64)
        is_attached = self._is_glued
        context = 2 * symbols + is_attached
        right_context = 2 * np.roll(context, -1) + np.roll(
            is_attached & (symbols > 127), -2
        )
        # Checksums depend on the actual digits. For all other tokens, only the symbol matters.
        token_keys = np.where(
            symbols & 255 >= NUMBER, self._spellings + symbols.max() + 1, symbols
        )
        codes, code_count = _factorize(
            (2 * token_keys + is_attached) * (right_context.max() + 1) + right_context
        )
        starts = np.arange(len(symbols))
        group_ids = np.roll(context, 1) * (len(CUE_IDS) + 1) + self._announced
        for length in range(1, max_tokens + 1):
            fits_in_line = self._room[starts] >= length
            starts = starts[fits_in_line]
            group_ids, group_count = _factorize(
                group_ids[fits_in_line] * code_count + codes[starts + length - 1]
            )
            representatives = np.empty(group_count, starts.dtype)
            representatives[group_ids] = starts
            yield length, starts, group_ids, representatives

    def features(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hashed features of the given segments, one column per segment."""
        end = start + length
        symbol_at, is_attached = (
            partial(values.take, mode="wrap")
            for values in (self._symbols, self._is_glued)
        )
        low, high = (
            np.searchsorted(self._digit_places, pos)
            for pos in (self._starts[start], self._ends[end - 1])
        )
        digit_count = np.minimum(high - low, 24)
        cue = self._announced[start]
        passes_luhn = (
            self._luhn_sums[high % 2, high] - self._luhn_sums[high % 2, low]
        ) % 10 == 0
        pattern = (symbol_at(start), self._outline.of(start + 1, end))
        space_count = np.minimum(self._blanks[end] - self._blanks[start + 1], 7)
        # An adjacent token matters most when no space separates it from the span; then the next one out matters too.
        left = (
            symbol_at(start - 1),
            is_attached(start),
            is_attached(start) & is_attached(start - 1),
        )
        right = (
            symbol_at(end),
            is_attached(end),
            is_attached(end + 1) & (symbol_at(end + 1) > 127),
        )
        left, right = (
            [part * (context[0] != LINE_FEED) for part in context]
            for context in (left, right)
        )
        templates = [
            (0 * start,),
            (end - start,),
            pattern,
            (*pattern, cue),
            (*pattern, symbol_at(end) >> 8),
            (*pattern, cue, left[0]),
            (*pattern, self._large[end] > self._large[start]),
            (self._exact[start], self._exact_outline.of(start + 1, end)),
            (digit_count, passes_luhn & (digit_count >= 13)),
            (digit_count, cue),
            (symbol_at(start), symbol_at(end - 1)),
            (space_count, np.minimum(self._plain[end] - self._plain[start], 3)),
            (symbol_at(start - 1), cue),
            (*left, symbol_at(start) & 255),
            (*right, symbol_at(end - 1) & 255),
            (left[2], right[2]),
        ]
        return np.array(
            [
                _hash_features(template_id, parts)
                for template_id, parts in enumerate(templates)
            ]
        )

    def spelling_features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed lexical features, one column per distinct token, and each token's column index.

        The rows represent a word directly before a segment, directly after it, and inside it (whole word, prefix and
        suffix). Punctuation and numbers get feature 0, since their symbols fully describe them.
        """
        lowered = pc.utf8_lower(self._distinct)
        affixes = (
            pc.utf8_slice_codeunits(lowered, *bounds)
            for bounds in ((0, _AFFIX_LENGTH), (-_AFFIX_LENGTH,))
        )
        templates = enumerate(
            [*[string_hashes(lowered)] * 3, *map(string_hashes, affixes)],
            _LEXICAL_TEMPLATE_OFFSET,
        )
        is_word = pc.utf8_is_alpha(lowered).to_numpy(zero_copy_only=False)
        return (
            np.array([_hash_features(i, (hashes,)) for i, hashes in templates])
            * is_word,
            self._spellings,
        )

    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's text index and its start and end offsets within that text, in code points."""
        continuations = np.flatnonzero(self._data >> 6 == 2)
        text_ids = np.repeat(
            np.arange(len(self._offsets) - 1),
            np.diff(np.searchsorted(self._starts, self._offsets)),
        )
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuations, offsets)
            for offsets in (self._offsets, self._starts, self._ends)
        )
        return text_ids, starts - text_starts[text_ids], ends - text_starts[text_ids]


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Dictionary-encode the keys, returning their zero-based codes and the number of distinct keys."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def _hash_features(template_id: int, parts: tuple[np.ndarray, ...]) -> np.ndarray:
    hashes = np.uint64(template_id + 1 << 32)
    for part in parts:
        hashes = (hashes + part.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> 29
    return (hashes >> 64 - FEATURE_BITS).astype(np.int32)
