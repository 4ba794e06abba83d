"""PII detection using regex rules, plus a semi-Markov conditional random field (CRF) for what the rules miss.

The CRF scores whole candidate segments by their shape, their checksums, and the lexical features of the words in and
around them, and predicts boundaries and entity kinds jointly.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length, struct, xxhash64

from lotcast.llm.blocks import compute_block_slices, block_udf
from lotcast.llm.corpus import sanitize_text
from lotcast.llm.pii_rules import find_rule_spans
from lotcast.llm.pii_segments import FEATURE_BITS, Segments
from lotcast.llm.semi_crf import (
    viterbi_decode,
    compute_marginals,
    compute_pruning_thresholds,
)
from lotcast.llm.spans import replace_spans

logger = logging.getLogger(__name__)

# A word or affix gets its own weights once it occurs in or next to this many annotated spans.
MIN_LEXICAL_LABELS = 3

_BATCH_BYTES = 3_000
_LEARNING_RATE = 0.5
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("by_rule", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class PiiModel:
    """A trained semi-Markov CRF. ``weights[rows[feature]]`` holds a hashed feature's weights, one per entity kind.

    ``max_tokens`` is the length of the longest training span, and ``unused_labels`` is the number of annotated spans
    that were skipped as invalid.
    """

    kinds: list[str]
    rows: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    max_tokens: int
    unused_labels: int

    def spans(self, texts: pa.Array) -> list[list[tuple[int, str, int]]]:
        """Return the start, kind and end of the entities in each text's most probable segmentation."""
        segments = Segments(texts)
        thresholds = compute_pruning_thresholds(self.transitions)
        candidates = []
        features, lexical_ids = segments.spelling_features()
        before, after, inside = _compute_lexical_scores(
            self.weights, self.rows[features]
        )
        # This upper bound on a segment's lexical score over all kinds prunes most segments with a single comparison.
        start_scores, end_scores = _compute_boundary_scores(
            *(
                part.max(axis=1, initial=0)[lexical_ids]
                for part in (before, after, inside)
            )
        )
        for length, first, group, representatives in segments.alike_candidates(
            self.max_tokens
        ):
            scores = sum(
                self.weights.take(row, axis=0)
                for row in self.rows[segments.features(representatives, length)]
            )
            margins = (scores - thresholds).max(axis=1, initial=-np.inf)
            is_candidate = (
                margins[group] + start_scores[first] + end_scores[first + length] > 0
            )
            first = first[is_candidate]
            scores = scores[group[is_candidate]]
            scores += (
                before[lexical_ids[first - 1]] + after[lexical_ids[first + length]]
            )
            scores += inside[lexical_ids[first[:, None] + np.arange(length)]].sum(
                axis=1
            )
            segment, label = np.nonzero(scores > thresholds)
            candidates.append(
                (
                    first[segment],
                    np.full(len(label), length),
                    label,
                    scores[segment, label],
                )
            )
        first, length, label, score = map(np.concatenate, zip(*candidates, strict=True))
        (text_ids, starts, ends), entities = segments.places(), [
            [] for _ in range(len(texts))
        ]
        for index in viterbi_decode(first, length, label, score, self.transitions):
            first_token = first[index]
            last_token = first[index] + length[index] - 1
            entities[text_ids[first_token]].append(
                (
                    int(starts[first_token]),
                    self.kinds[label[index]],
                    int(ends[last_token]),
                )
            )
        return entities


class _Batch(NamedTuple):
    """A mini-batch of annotated texts, with the first token, length and label of each valid span in text order."""

    segments: Segments
    first: np.ndarray
    length: np.ndarray
    labels: np.ndarray

    def spelling_features(self) -> np.ndarray:
        """Return the lexical features of all annotated spans, including duplicates."""
        features, lexical_ids = self.segments.spelling_features()
        (before, after, *inside), ends = (
            features[:, lexical_ids],
            self.first + self.length,
        )
        span_features = (
            row[first:end]
            for row in inside
            for first, end in zip(self.first, ends, strict=True)
        )
        return np.concatenate([before[self.first - 1], after[ends], *span_features])


def fit_pii_model(
    annotated: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 4 << 20,
    epochs: int = 3,
) -> PiiModel:
    """Train on rows of ``text``, a line or two each, and ``spans`` with ``kind``, ``start`` and ``end``.

    Rows are sampled by hash, up to ``max_examples`` rows and ``max_bytes`` of text. Spans may have any length, and the
    longest sets the model's maximum segment length. A span is skipped if it contains a null, starts or ends mid-token,
    crosses a line break or overlaps an earlier span; the count is stored in the model and logged as a warning. Null
    texts and span lists are treated as empty. With no spans, as with empty input, the model detects nothing.
    """
    examples = annotated.select(
        sanitize_text().alias("text"), expr("coalesce(spans, array()) AS spans")
    )
    hash_ordered = examples.filter(octet_length("text") <= max_bytes).orderBy(
        xxhash64("text")
    )
    sizes = [
        size
        for (size,) in hash_ordered.limit(max_examples)
        .select(octet_length("text"))
        .collect()
    ]
    sample = hash_ordered.limit(int(np.sum(np.cumsum(sizes) <= max_bytes))).toArrow()
    model = train_span_model(
        sample["text"].combine_chunks(), sample["spans"].to_pylist(), epochs
    )
    if model.unused_labels:
        logger.warning(
            "%s annotated spans are no whole tokens of one line, and weren't learned.",
            model.unused_labels,
        )
    return model


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii_spans``, each with ``kind``, ``start`` and ``end`` in code points, and a ``by_rule`` flag.

    All rule matches are kept, along with model spans that aren't contained in one. Spans are ordered by start, then by
    :data:`~lotcast.llm.pii_rules.RULE_KINDS`, with model spans last. Null and empty texts have no spans. Every row,
    including duplicates, is scanned independently, with no shuffle or truncation. An existing ``pii_spans`` column is
    replaced and all other columns are preserved. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def merge_spans(text: str, model_spans: list[tuple[int, str, int]]) -> list[tuple]:
        rule_spans = [
            (kind, start, end, True) for start, kind, end in find_rule_spans(text)
        ]
        merged, max_end = [], 0
        for span in sorted(
            rule_spans
            + [(kind, start, end, False) for start, kind, end in model_spans],
            key=lambda s: s[1],
        ):
            _, _, end, by_rule = span
            if by_rule or end > max_end:
                merged.append(span)
            max_end = max(max_end, end)
        return merged

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                merge_spans,
                texts.to_pylist(),
                PiiModel(**broadcast_model.value).spans(texts),
            ),
            pa.list_(_SPAN_TYPE),
        )

    return_type = (
        "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, by_rule: BOOLEAN>>"
    )
    return docs.withColumn(
        "pii_spans", block_udf(detect_spans, return_type)(sanitize_text())
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span from :func:`find_pii` with its kind in brackets, leaving everything else unchanged."""
    with_spans = find_pii(docs.select("text", struct("*").alias("row")), model)
    redacted = col("row").withField("text", replace_spans("pii_spans", "[{kind}]"))
    return with_spans.select(redacted.alias("row")).select("row.*")


def train_span_model(
    texts: pa.Array, spans: list[list[dict | None]], epochs: int
) -> PiiModel:
    """Train with AdaGrad. Only features of annotated spans get their own weights; all others share row 0."""
    kinds = sorted(
        {span["kind"] for row in spans for span in filter(None, row)} - {None}
    )
    batches = (
        [
            _build_batch(texts[block], spans[block], kinds)
            for block in compute_block_slices(texts, _BATCH_BYTES)
        ]
        if kinds
        else []
    )
    lengths = [length for batch in batches for length in batch.length.tolist()]
    lexical_features, counts = np.unique(
        np.concatenate([[0], *map(_Batch.spelling_features, batches)]),
        return_counts=True,
    )
    shape_features = (
        batch.segments.features(batch.first, batch.length).ravel() for batch in batches
    )
    vocabulary = np.unique(
        np.concatenate(
            [[0], lexical_features[counts >= MIN_LEXICAL_LABELS], *shape_features]
        )
    )
    feature_to_row = np.zeros(1 << FEATURE_BITS, np.min_scalar_type(len(vocabulary)))
    feature_to_row[vocabulary] = np.arange(len(vocabulary))

    parameters = np.zeros((len(vocabulary) + len(kinds), len(kinds)))
    max_tokens = max(lengths, default=1)
    squared_grad_sum = np.full_like(parameters, 0.1)
    weights, transitions = np.split(parameters, [len(vocabulary)])
    for batch in [
        batch for batch in batches if len(batch.segments.candidates(1))
    ] * epochs:
        gradient = _compute_gradient(
            batch, max_tokens, feature_to_row, weights, transitions
        )
        squared_grad_sum += gradient * gradient
        parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    num_skipped = sum(map(len, spans)) - len(lengths)
    return PiiModel(
        kinds,
        feature_to_row,
        weights.astype(np.float32),
        transitions,
        max_tokens,
        num_skipped,
    )


def _build_batch(
    texts: pa.Array, spans: list[list[dict | None]], kinds: list[str]
) -> _Batch:
    segments = Segments(texts)
    text_ids, *bounds = (values.tolist() for values in segments.places())
    token_by_start, token_by_end = (
        {key: token for token, key in enumerate(zip(text_ids, offsets, strict=True))}
        for offsets in bounds
    )
    annotated = sorted(
        (
            token_by_start[text_id, span["start"]],
            token_by_end[text_id, span["end"]] + 1,
            kinds.index(span["kind"]),
        )
        for text_id, row in enumerate(spans)
        for span in filter(None, row)
        if span["kind"] is not None
        and (text_id, span["start"]) in token_by_start
        and (text_id, span["end"]) in token_by_end
    )
    gold_spans, previous_end = [], 0
    for first, end, label in annotated:
        if (
            previous_end
            <= first
            < end
            <= segments.line_ends[np.searchsorted(segments.line_ends, first)]
        ):
            gold_spans.append((first, end - first, label))
            previous_end = end
    return _Batch(segments, *np.array(gold_spans, int).reshape(-1, 3).T)


def _compute_lexical_scores(
    weights: np.ndarray, lexical_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's score when it is before, after or inside a segment. Out-of-vocabulary features score 0."""
    before, after, *inside = np.vstack([0 * weights[:1], weights[1:]]).take(
        lexical_rows, axis=0
    )
    return before, after, sum(inside)


def _compute_boundary_scores(
    before: np.ndarray, after: np.ndarray, inside: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token scores such that a segment's lexical score is ``start_scores[first] + end_scores[end]``."""
    prefix_sums = np.cumsum(inside, axis=0, dtype=float) - inside
    return np.roll(before, 1, axis=0) - prefix_sums, after + prefix_sums


def _compute_gradient(
    batch: _Batch,
    max_tokens: int,
    feature_to_row: np.ndarray,
    weights: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the batch's negative log-likelihood, with weight rows followed by transition rows."""
    segments = batch.segments
    lengths = np.arange(1, max_tokens + 1)
    starts_by_length = [segments.candidates(length) for length in lengths]
    first = np.concatenate(starts_by_length)
    length = np.repeat(lengths, list(map(len, starts_by_length)))
    features, lexical_ids = segments.spelling_features()
    segment_rows = feature_to_row[segments.features(first, length)]
    lexical_rows = feature_to_row[features[:, lexical_ids]]
    start_scores, end_scores = _compute_boundary_scores(
        *_compute_lexical_scores(weights, lexical_rows)
    )
    scores = (
        weights[segment_rows].sum(axis=0)
        + start_scores[first]
        + end_scores[first + length]
    )

    score_grad, transition_grad = compute_marginals(
        first, length, scores, transitions, segments.line_ends
    )
    score_grad[
        np.searchsorted(length << 32 | first, batch.length << 32 | batch.first),
        batch.labels,
    ] -= 1
    is_adjacent = (batch.first + batch.length)[:-1] == batch.first[1:]
    np.subtract.at(
        transition_grad,
        (batch.labels[:-1][is_adjacent], batch.labels[1:][is_adjacent]),
        1,
    )

    start_grad, end_grad = (
        _scatter_add(tokens[None], score_grad, len(lexical_ids))
        for tokens in (first, first + length)
    )
    token_grads = (
        np.roll(start_grad, -1, axis=0),
        end_grad,
        np.cumsum(start_grad - end_grad, axis=0),
    )
    lexical_grad = sum(
        map(
            _scatter_add,
            np.split(lexical_rows, [1, 2]),
            token_grads,
            [len(weights)] * 3,
        )
    )
    lexical_grad[0] = 0
    return np.vstack(
        [
            _scatter_add(segment_rows, score_grad, len(weights)) + lexical_grad,
            transition_grad,
        ]
    )


def _scatter_add(places: np.ndarray, values: np.ndarray, height: int) -> np.ndarray:
    """Build a matrix with ``height`` rows by adding each ``values[i]`` to every row indexed by ``places[:, i]``."""
    return np.transpose(
        [
            np.bincount(places.ravel(), np.tile(column, len(places)), height)
            for column in values.T
        ]
    )
