"""Toxicity scoring: predict a text's expected severity grade by ordinal regression on its words and word stems.

These *terms* are hashed into a fixed number of buckets, which bounds the model size without dropping any term.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    sqrt,
    stddev_pop,
    struct,
    xxhash64,
)

from lotcast.llm.blocks import (
    LARGE_BLOCK_BYTES,
    compute_block_slices,
    block_udf,
    to_struct_array,
    compute_prefix_sums,
)
from lotcast.llm.corpus import sanitize_text, with_struct_fields
from lotcast.llm.ordinal import SparseRows, predict_exceedance, fit_ordinal
from lotcast.llm.words import NON_ALPHANUMERIC, TokenizedTexts, string_hashes
from lotcast.session import staged

STEM_LENGTHS = (4, 6)
TERM_HASH_BUCKETS = 1 << 24

# Term counts are normalized by the square root of text length in these units, so one word weighs less in a long text.
_LENGTH_UNIT = 100

# Normalization would dilute any proportion of insults in a long enough text, so longer texts are also scored in sliding
# windows of this size.
WINDOW_WORDS = 200

# A term is a candidate feature if its texts' mean grade is at least this many standard errors above the overall mean.
_MIN_TREND = 3.5


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted ordinal regression model.

    ``terms`` holds the sorted hash buckets with nonzero weights. One threshold separates each pair of adjacent ``grades``.
    """

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    l2_penalty: float = 0.05,
) -> ToxicityModel:
    """Fit a model on the ``docs`` with a ``grade`` in ``labels``: an integer, 0 for benign and higher for more toxic.

    At most ``max_examples`` labelled documents are sampled by id hash. Spark selects all terms clearly associated with
    higher grades, and only their counts are collected to the driver. Weights are non-negative, so a benign word cannot
    offset an insult.

    Labels with a null id or grade are ignored. Examples are deduplicated by id and by text, keeping the highest grade.
    With fewer than two distinct grades, including for empty input, the model predicts severity 0 for every text.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples = staged(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("grade").cast("long").alias("grade"))
    )
    mean, stddev, max_grade = examples.agg(
        avg("grade"), stddev_pop("grade"), F.max("grade")
    ).first()
    if not stddev:
        return ToxicityModel(np.zeros(0, int), np.zeros(0), np.zeros(0), np.zeros(1))

    # In large samples even common words are statistically significant, so also require a minimum effect size.
    selected_terms = (
        examples.mapInArrow(
            _aggregate_term_grades, "term INT, texts BIGINT, grades DOUBLE"
        )
        .groupBy("term")
        .agg(
            F.sum("texts").alias("texts"),
            (F.sum("grades") / F.sum("texts") - mean).alias("rise"),
        )
        .withColumn("trend", col("rise") * sqrt("texts") / stddev)
        .filter(
            (col("trend") >= _MIN_TREND)
            & (col("rise") >= min(stddev, max_grade - mean) / 2)
        )
    )
    terms = np.sort(selected_terms.select("term").toArrow()["term"].to_numpy())
    features, targets = _build_training_matrix(examples, terms, max_examples)
    grades, levels = np.unique(targets, return_inverse=True)
    weights, thresholds = fit_ordinal(features, levels, len(terms), l2_penalty)
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(terms[nonzero], weights[nonzero], thresholds, grades)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_severity: float = 0.5
) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade) and ``rejected`` (severity above ``max_severity``).

    A text's score is the maximum over the full text and its :data:`WINDOW_WORDS`-word windows, which overlap by half.
    Rows, including duplicates, are scored independently without a shuffle. Null and empty texts get the lowest
    severity. Existing columns with these names are overwritten and others are preserved. Empty input returns no rows.
    """

    def score(texts: pa.Array) -> pa.Array:
        exceedance = predict_exceedance(
            _compute_max_scores(texts, model.terms, model.weights)[:, None],
            model.thresholds,
        )
        return to_struct_array(
            severity=model.grades[0] + exceedance @ np.diff(model.grades),
            grade=model.grades[(exceedance > 0.5).sum(axis=1)].astype(np.int32),
        )

    result = block_udf(score, "severity DOUBLE, grade INT")(sanitize_text())
    return with_struct_fields(docs, result, "severity", "grade").withColumn(
        "rejected", col("severity") > max_severity
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_severity: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` rejects, leaving all columns unchanged."""
    packed = docs.select("text", struct("*").alias("row"))
    return (
        score_toxicity(packed, model, max_severity)
        .filter("NOT rejected")
        .select("row.*")
    )


def term_slots(terms: pa.Array) -> pa.Array:
    """Return the hash bucket of each term, which is either a word or a stem suffixed with ``*``."""
    buckets = string_hashes(terms.fill_null("")) % TERM_HASH_BUCKETS
    return pa.array(
        buckets, pa.int32(), mask=terms.is_null().to_numpy(zero_copy_only=False)
    )


def _get_term_variants(distinct_words: pa.Array) -> list[pa.Array]:
    words = pc.utf8_lower(distinct_words)

    def extract_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)

    return [words, *map(extract_stems, STEM_LENGTHS)]


def _count_terms(
    words: TokenizedTexts,
    starts: np.ndarray,
    sizes: np.ndarray,
    terms: np.ndarray | None = None,
) -> tuple[SparseRows, np.ndarray]:
    """Count ``terms`` (by default, all observed terms) in each span of ``sizes`` words beginning at ``starts``."""
    encoded = words.strings().dictionary_encode()
    variants = list(map(term_slots, _get_term_variants(encoded.dictionary)))
    terms = (
        pa.concat_arrays(variants).drop_null().unique().to_numpy()
        if terms is None
        else terms
    )
    packed_keys = []
    for variant in variants:
        term_idx = (
            pc.index_in(variant, pa.array(terms, pa.int32()))
            .fill_null(-1)
            .to_numpy()[encoded.indices.to_numpy()]
        )
        matches = np.flatnonzero(term_idx >= 0)
        low = np.searchsorted(matches, starts)
        high = np.searchsorted(matches, starts + sizes)
        span_idx, match_idx = _expand_group_indices(high - low)
        packed_keys.append(
            span_idx << 32 | term_idx[matches[low[span_idx] + match_idx]]
        )
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return (
        SparseRows(len(starts), unique_keys >> 32, unique_keys & 0xFFFFFFFF, counts),
        terms,
    )


def _expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - compute_prefix_sums(sizes)[group_idx]


def _build_features(
    words: TokenizedTexts, starts: np.ndarray, sizes: np.ndarray, terms: np.ndarray
) -> SparseRows:
    counts, _ = _count_terms(words, starts, sizes, terms)
    return counts._replace(
        value=(1 + np.log(counts.value)) / np.sqrt(1 + sizes[counts.row] / _LENGTH_UNIT)
    )


def _compute_max_scores(
    texts: pa.Array, terms: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the maximum score over each full text and its sliding windows. The last window aligns with the text's end."""
    words = TokenizedTexts(texts, NON_ALPHANUMERIC)
    stride = WINDOW_WORDS // 2
    excess = words.counts - WINDOW_WORDS
    text_idx, window_idx = _expand_group_indices(
        np.where(excess > 0, (excess - 1) // stride + 2, 0)
    )
    starts = np.append(
        words.first[:-1],
        words.first[text_idx] + np.minimum(window_idx * stride, excess[text_idx]),
    )
    sizes = np.append(words.counts, np.full(len(text_idx), WINDOW_WORDS))
    max_scores, window_scores = np.split(
        _build_features(words, starts, sizes, terms).times(weights), [len(texts)]
    )
    np.maximum.at(max_scores, text_idx, window_scores)
    return max_scores


def _aggregate_term_grades(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in compute_block_slices(batch["text"], LARGE_BLOCK_BYTES):
            words = TokenizedTexts(batch["text"][block], NON_ALPHANUMERIC)
            counts, terms = _count_terms(words, words.first[:-1], words.counts)
            grade_sums = np.bincount(
                counts.column, batch["grade"][block].to_numpy()[counts.row]
            ).astype(float)
            yield pa.record_batch(
                {
                    "term": terms,
                    "texts": np.bincount(counts.column),
                    "grades": grade_sums,
                }
            )


def _build_training_matrix(
    examples: DataFrame, terms: np.ndarray, max_examples: int
) -> tuple[SparseRows, np.ndarray]:
    def extract_features(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, NON_ALPHANUMERIC)
        features = _build_features(words, words.first[:-1], words.counts, terms)
        entries = to_struct_array(
            term=features.column.astype(np.int32),
            value=features.value.astype(np.float32),
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(features.row, np.arange(len(texts) + 1)), entries
        )

    features_udf = block_udf(extract_features, "ARRAY<STRUCT<term: INT, value: FLOAT>>")
    encoded = examples.select(
        xxhash64("text").alias("position"), "grade", features_udf("text").alias("cells")
    )
    # One id can map to multiple texts, so apply the limit to texts as well.
    table = encoded.orderBy("position").limit(max_examples).toArrow()
    entries = table["cells"].combine_chunks()
    term_idx, values = (field.to_numpy() for field in entries.flatten().flatten())
    row_idx = pc.list_parent_indices(entries).to_numpy()
    return (
        SparseRows(table.num_rows, row_idx, term_idx.astype(np.intp), values),
        table["grade"].to_numpy(),
    )
