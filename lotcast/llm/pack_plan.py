"""Shortest-pack-first histogram packing (Krell et al., 2021).

Planning uses only the histogram of piece lengths, so its cost depends on the sequence length rather than the size of
the corpus.
"""

import math
from collections.abc import Mapping
from heapq import heappop, heappush
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of ``count`` pieces of ``piece_length`` to consecutive sequences.

    Ranks start at ``first_rank`` and sequences at ``first_sequence``. Each piece skips its first ``skip`` tokens and
    writes the next ``length`` at ``offset`` in its sequence.
    """

    piece_length: int
    first_rank: int
    count: int
    skip: int
    length: int
    first_sequence: int
    offset: int


class _PackingPattern(NamedTuple):
    """Consecutive sequences with the same layout. The shortest pattern sorts first."""

    used: int
    first_sequence: int
    count: int


class _PendingPieces(NamedTuple):
    """Consecutively ranked pieces with the same number of unplaced tokens. The longest sort first."""

    minus_left: int
    piece_length: int
    first_rank: int
    count: int


def plan_packs(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[Placement]:
    """Assign pieces, longest first, to the shortest pattern, allocating new sequences only when they don't fit.

    Piece lengths alone can force padding: 600-token pieces leave 424 of 1,024 tokens unused. The sequence count is
    therefore capped to keep the padding ratio within ``max_padding``, unless more are needed to hold all tokens. At the
    cap, a piece that doesn't fit is split: its prefix fills the shortest pattern and the remainder is requeued.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    max_sequences = max(
        -(-total_tokens // capacity),
        math.floor(total_tokens / capacity / max(1 - max_padding, 1 / capacity)),
    )
    pending = sorted(
        _PendingPieces(-length, length, 0, count) for length, count in histogram.items()
    )
    patterns, placements, num_allocated = [], [], 0
    while pending:
        neg_remaining, piece_length, first_rank, piece_count = heappop(pending)
        remaining = -neg_remaining
        if num_allocated < max_sequences and (
            not patterns or patterns[0].used + remaining > capacity
        ):
            num_new = min(
                -(-piece_count // (capacity // remaining)),
                max_sequences - num_allocated,
            )
            heappush(patterns, _PackingPattern(0, num_allocated, num_new))
            num_allocated += num_new
        used, first_sequence, sequence_count = heappop(patterns)
        count, length = min(piece_count, sequence_count), min(
            remaining, capacity - used
        )
        placements.append(
            Placement(
                piece_length,
                first_rank,
                count,
                piece_length - remaining,
                length,
                first_sequence,
                used,
            )
        )
        if used + length < capacity:
            heappush(patterns, _PackingPattern(used + length, first_sequence, count))
        if count < sequence_count:
            heappush(
                patterns,
                _PackingPattern(used, first_sequence + count, sequence_count - count),
            )
        if length < remaining:
            heappush(
                pending,
                _PendingPieces(length - remaining, piece_length, first_rank, count),
            )
        if count < piece_count:
            heappush(
                pending,
                _PendingPieces(
                    -remaining, piece_length, first_rank + count, piece_count - count
                ),
            )
    return placements
