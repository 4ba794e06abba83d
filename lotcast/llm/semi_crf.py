"""Inference algorithms for a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A line of tokens is segmented into *entities* (labelled segments of bounded length) and single non-entity tokens.
A segmentation's score is the sum of its entity scores, plus ``transitions[a, b]`` wherever an entity with label b
directly follows one with label a. Non-entity tokens score 0.
"""

import numpy as np

_LOG_ZERO = -1e9


def viterbi_decode(
    starts: np.ndarray,
    length: np.ndarray,
    label: np.ndarray,
    score: np.ndarray,
    transitions: np.ndarray,
) -> list[int]:
    """Return the indices of the labelled segments in the highest-scoring segmentation, in sequence order.

    The Viterbi recursion only visits positions where a segment starts or ends.
    """
    ends = (starts + length).tolist()
    labels = label.tolist()
    scores = score.tolist()
    trans = transitions.tolist()
    segments_by_start, segments_by_end = {}, {}
    for segment, start in enumerate(starts.tolist()):
        segments_by_start.setdefault(start, []).append(segment)
        segments_by_end.setdefault(ends[segment], []).append(segment)
    best_outside, best = (0.0, -1), {}
    for position in sorted({*segments_by_start, *segments_by_end}):
        predecessors = segments_by_end.get(position, [])
        for segment in segments_by_start.get(position, []):
            candidates = (
                (best[prev][0] + trans[labels[prev]][labels[segment]], prev)
                for prev in predecessors
            )
            path_score, backpointer = max([best_outside, *candidates])
            best[segment] = (path_score + scores[segment], backpointer)
        best_outside = max(
            [best_outside, *((best[segment][0], segment) for segment in predecessors)]
        )
    path, segment = [], best_outside[1]
    while segment >= 0:
        path.append(segment)
        segment = best[segment][1]
    return path[::-1]


def compute_pruning_thresholds(transitions: np.ndarray) -> np.ndarray:
    """Return the per-label score below which a segment always loses to non-entity tokens, whatever its neighbours."""
    return -(transitions.max(axis=0, initial=0) + transitions.max(axis=1, initial=0))


def compute_marginals(
    starts: np.ndarray,
    length: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
    line_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each (segment, label) pair and the expected count of each transition.

    ``line_ends`` holds the indices of the line terminator tokens, which no segment covers. The forward and backward
    passes are vectorized across lines.
    """
    num_tokens = line_ends[-1] + 1
    num_labels = scores.shape[1]
    offsets = np.arange(length.max())
    line_starts = np.append(0, line_ends[:-1] + 1)
    steps = [
        line_starts[line_starts + step < line_ends] + step
        for step in range((line_ends - line_starts).max())
    ]
    potentials = np.full(
        (num_tokens + len(offsets), len(offsets), num_labels), _LOG_ZERO
    )
    potentials[starts, length - 1] = scores
    # The last label represents a non-entity token.
    padded_transitions = np.pad(transitions, (0, 1))

    # Forward log scores per token and label: prefixes before a segment starting here, and through one ending here.
    alpha_start, alpha_end = np.zeros((2, num_tokens + len(offsets), num_labels + 1))
    alpha_end += _LOG_ZERO
    for token in steps:
        start = token[:, None] - offsets
        alpha_end[token, :-1] = _logsumexp(
            alpha_start[start, :-1] + potentials[start, offsets], 1
        )
        alpha_end[token, -1] = alpha_start[token, -1]
        alpha_start[token + 1] = _logsumexp(
            alpha_end[token, :, None] + padded_transitions, 1
        )

    # Backward log scores: suffixes after a segment ending here, and suffixes that begin with one starting here.
    beta_end, beta_start = np.zeros((2, num_tokens + len(offsets), num_labels + 1))
    beta_start[:, :-1] = _LOG_ZERO
    for token in reversed(steps):
        beta_end[token] = _logsumexp(
            padded_transitions + beta_start[token + 1, None], 2
        )
        beta_start[token, :-1] = _logsumexp(
            potentials[token] + beta_end[token[:, None] + offsets, :-1], 1
        )
        beta_start[token, -1] = beta_end[token, -1]

    log_z = np.repeat(alpha_start[line_ends, -1], line_ends - line_starts + 1)[:, None]
    marginals = np.exp(
        alpha_start[starts, :-1]
        + scores
        + beta_end[starts + length - 1, :-1]
        - log_z[starts]
    )
    pair_log_probs = (
        (alpha_end[:num_tokens, :-1] - log_z)[:, :, None]
        + transitions
        + beta_start[1 : num_tokens + 1, None, :-1]
    )
    return marginals, np.exp(pair_log_probs).sum(axis=0)


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return max_values.squeeze(axis) + np.log(np.exp(values - max_values).sum(axis=axis))
