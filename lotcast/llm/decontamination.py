"""Benchmark decontamination: detect and remove word windows (n-grams) of benchmark items in training texts.

The window hashes are broadcast, so the corpus is scanned without a shuffle. Each hash hit is verified against the
actual words. If the benchmark text is too large to broadcast, a fixed-size Bloom filter is broadcast instead, and its
hits are verified by a join with the windows.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode_outer,
    expr,
    octet_length,
    sha2,
    struct,
)

from lotcast.llm.blocks import compute_block_slices, block_udf, to_struct_array
from lotcast.llm.corpus import WORD_PATTERN, sanitize_text, with_struct_fields
from lotcast.llm.spans import replace_spans
from lotcast.llm.words import NON_ALPHANUMERIC, RollingHash, TokenizedTexts, mix_hashes
from lotcast.operators.joins import join_lookup
from lotcast.session import staged

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Limit on the benchmark text size. The hash index is about ten times as large, the Bloom filter exactly eight times.
MAX_BROADCAST_BYTES = 8 << 20

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = (
    f"ARRAY<STRUCT<{', '.join(f'{field}: BIGINT' for field in _SPAN_FIELDS)}>>"
)


class _WindowIndex(NamedTuple):
    """A hash index of benchmark windows.

    The windows with hash ``hashes[i]`` are ``entries[bounds[i]:bounds[i + 1]]``. Each entry holds the start and end
    offsets in ``text`` and an index into ``item_ids``.
    """

    sizes: list[int]
    hashes: pd.Index
    bounds: np.ndarray
    entries: np.ndarray
    text: bytes
    item_ids: list[str | None]

    def items_with(self, phrase: bytes, slot: int) -> set[str | None]:
        """Return the ids of the items in hash ``slot`` that contain ``phrase``, excluding hash collisions."""
        candidates = self.entries[self.bounds[slot] : self.bounds[slot + 1]].tolist()
        return {
            self.item_ids[item_idx]
            for start, end, item_idx in candidates
            if self.text[start:end] == phrase
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Check each row against ``benchmark`` (``item_id``, ``text``). An item shorter than a window counts as one window.

    Adds ``n_words``; ``hit_spans``, the matched spans as word and code point offsets; ``n_hit``, the number of matched
    words; ``item_ids``, as sorted strings; and ``contaminated``, true if there are matches and they cover at least
    ``min_hit_percent`` of the words. Null and empty texts have no words, in both tables. Items with a null id are
    matched but not listed, and duplicate ids are listed once. Every row is evaluated independently, duplicates too.

    Long texts are never truncated. Existing columns with the five output names are overwritten, and all others are
    preserved. Empty input returns no rows, and an empty benchmark matches nothing.

    The corpus is scanned once, or twice if the benchmark exceeds ``max_broadcast_bytes`` by any amount. Only the hits
    are staged between scans, never the texts.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    benchmark_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 1)).first()[0]
        or 1
    )
    if benchmark_bytes <= max_broadcast_bytes:
        scanned = _scan_for_hits(
            _with_empty_hits(docs), _build_window_index(items.toArrow(), window_words)
        )
    else:
        joined = _with_joined_hits(
            docs, items, window_words, filter_cells=max_broadcast_bytes
        )
        scanned = _scan_for_hits(
            joined, _build_window_index(items.limit(0).toArrow(), window_words)
        )
    n_hit = expr(
        "aggregate(hit_spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    is_contaminated = expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words")
    return scanned.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, cut_spans: bool = False, **options: int
) -> DataFrame:
    """Drop contaminated rows, preserving the input columns. ``options`` are passed to :func:`find_contamination`.

    The remaining rows are unchanged unless ``cut_spans`` is set, which removes any matched spans from their text.
    """
    scanned = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    clean_docs = scanned.where("NOT contaminated")
    if cut_spans:
        clean_docs = clean_docs.withColumn(
            "row", col("row").withField("text", replace_spans("hit_spans", ""))
        )
    return clean_docs.select("row.*")


def _compute_windows(
    items: TokenizedTexts, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the word count of every window in the items."""
    sizes = np.repeat(np.minimum(items.counts, window_words), items.counts)
    start_idx = np.flatnonzero(items.remaining() >= sizes)
    return start_idx, sizes[start_idx]


def _build_window_index(items: pa.Table, window_words: int) -> _WindowIndex:
    texts = items["text"].combine_chunks()
    hashes = [np.zeros(0, np.uint64)]
    entries = [np.zeros((0, 3), np.int32)]
    sizes = set()
    text_buffer = b""
    for rows in compute_block_slices(texts):
        words = TokenizedTexts(texts[rows], NON_ALPHANUMERIC)
        start_idx, lengths = _compute_windows(words, window_words)
        starts = words.starts[start_idx]
        ends = words.starts[start_idx + lengths] - 1
        hashes.append(
            RollingHash(np.frombuffer(words.joined, np.uint8)).of(starts, ends)
        )
        locations = [
            starts + len(text_buffer),
            ends + len(text_buffer),
            words.text_numbers()[start_idx] + rows.start,
        ]
        entries.append(np.column_stack(locations).astype(np.int32))
        sizes.update(np.unique(lengths).tolist())
        text_buffer += words.joined
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    keys, offsets = np.unique(hashes[order], return_index=True)
    by_hash = np.concatenate(entries)[order]
    item_ids = items["item_id"].to_pylist()
    return _WindowIndex(
        sorted(sizes),
        pd.Index(keys),
        np.append(offsets, len(order)),
        by_hash,
        text_buffer,
        item_ids,
    )


def _with_empty_hits(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {
            "hit_spans": array().cast(_SPANS_TYPE),
            "item_ids": array().cast("ARRAY<STRING>"),
        }
    )


def _with_joined_hits(
    docs: DataFrame, items: DataFrame, window_words: int, filter_cells: int
) -> DataFrame:
    """Add unmerged ``hit_spans`` and ``item_ids``. Duplicate texts are verified once, and no items are collected."""
    windows = staged(_explode_windows(items, window_words, filter_cells))
    bloom = np.zeros(filter_cells, np.int64)
    cell_masks = windows.groupBy("cell").agg(bit_or("bits")).toArrow()
    bloom[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    sizes = [row.size for row in windows.select("size").distinct().collect()]

    columns = ("hit_spans", "item_ids")
    digest = sha2(sanitize_text(), 256).alias("digest")
    candidates = _find_bloom_candidates(
        docs.select(digest, sanitize_text().alias("text")), bloom, sizes
    ).distinct()
    phrase_items = windows.groupBy("phrase").agg(collect_set("item_id").alias("owners"))
    hits = join_lookup(candidates, phrase_items, ["phrase"], "inner").withColumn(
        "item_id", explode_outer("owners")
    )
    span = expr("struct(first_word, end_word, 0L AS start, 0L AS end)")
    by_digest = (
        hits.groupBy("digest")
        .agg(collect_set(span), collect_set("item_id"))
        .toDF("digest", *columns)
    )
    joined = join_lookup(
        docs.drop(*columns).select(digest, struct("*").alias("row")),
        staged(by_digest),
        ["digest"],
    )
    return joined.select(
        "row.*", *(coalesce(name, array()).alias(name) for name in columns)
    )


def _compute_bloom_positions(
    words: TokenizedTexts,
    hasher: RollingHash,
    start_idx: np.ndarray,
    size: np.ndarray | int,
    filter_cells: int,
) -> list[np.ndarray]:
    """Return each window's Bloom filter cell index and a mask of the three bits it sets in that cell."""
    hashes = hasher.of(words.starts[start_idx], words.starts[start_idx + size] - 1)
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in (46, 52, 58)]
    )
    return [(mix_hashes(hashes) % filter_cells).astype(np.int32), masks.view(np.int64)]


def _explode_windows(
    items: DataFrame, window_words: int, filter_cells: int
) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in compute_block_slices(batch["text"])
        ):
            words = TokenizedTexts(block["text"], NON_ALPHANUMERIC)
            start_idx, sizes = _compute_windows(words, window_words)
            positions = _compute_bloom_positions(
                words,
                RollingHash(np.frombuffer(words.joined, np.uint8)),
                start_idx,
                sizes,
                filter_cells,
            )
            phrases = pa.array(map(words.phrase, start_idx, sizes), pa.binary())
            values = [
                block["item_id"].take(words.text_numbers()[start_idx]),
                phrases,
                sizes,
                *positions,
            ]
            yield pa.record_batch(values, ["item_id", "phrase", "size", "cell", "bits"])

    return items.mapInArrow(
        generate_windows,
        "item_id STRING, phrase BINARY, size BIGINT, cell INT, bits BIGINT",
    )


def _find_bloom_candidates(
    texts: DataFrame, bloom: np.ndarray, sizes: list[int]
) -> DataFrame:
    """Return the spans that pass the Bloom filter: all true matches, plus a few false positives."""
    bloom_bc = texts.sparkSession.sparkContext.broadcast(bloom)

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in compute_block_slices(batch["text"])
        ):
            words = TokenizedTexts(block["text"], NON_ALPHANUMERIC)
            hasher = RollingHash(np.frombuffer(words.joined, np.uint8))
            remaining = words.remaining()
            for size in sizes:
                start_idx = np.flatnonzero(remaining >= size)
                cell_idx, masks = _compute_bloom_positions(
                    words, hasher, start_idx, size, len(bloom_bc.value)
                )
                start_idx = start_idx[bloom_bc.value[cell_idx] & masks == masks]
                row_idx = np.searchsorted(words.first, start_idx, side="right") - 1
                phrases = (words.phrase(idx, size) for idx in start_idx)
                positions = start_idx - words.first[row_idx]
                values = [
                    block["digest"].take(row_idx),
                    pa.array(phrases, pa.binary()),
                    positions,
                    positions + size,
                ]
                yield pa.record_batch(
                    values, ["digest", "phrase", "first_word", "end_word"]
                )

    return texts.mapInArrow(
        probe_filter, "digest STRING, phrase BINARY, first_word BIGINT, end_word BIGINT"
    )


def _scan_for_hits(docs: DataFrame, index: _WindowIndex) -> DataFrame:
    """Merge the hits from ``index`` into the existing ``hit_spans`` and ``item_ids``."""
    index_bc = docs.sparkSession.sparkContext.broadcast(tuple(index))

    def scan_block(
        texts: pa.Array, prior_spans: pa.Array, prior_ids: pa.Array
    ) -> pa.Array:
        words = TokenizedTexts(texts, NON_ALPHANUMERIC)
        spans = prior_spans.to_pylist()
        item_ids = prior_ids.to_pylist()
        hits = _find_verified_hits(words, _WindowIndex(*index_bc.value))
        for row in hits.keys() | {
            row for row, row_spans in enumerate(spans) if row_spans
        }:
            ranges, matched_ids = hits.get(row, ([], set()))
            ranges += [(span["first_word"], span["end_word"]) for span in spans[row]]
            spans[row] = _merge_spans(texts[row].as_py(), ranges)
            item_ids[row] = sorted(matched_ids.union(item_ids[row]) - {None})
        return to_struct_array(
            n_words=words.counts,
            hit_spans=pa.array(
                spans,
                pa.list_(pa.struct([(field, pa.int64()) for field in _SPAN_FIELDS])),
            ),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
        )

    scan = block_udf(
        scan_block, f"n_words BIGINT, hit_spans {_SPANS_TYPE}, item_ids ARRAY<STRING>"
    )
    return with_struct_fields(
        docs,
        scan(sanitize_text(), "hit_spans", "item_ids"),
        "n_words",
        "hit_spans",
        "item_ids",
    )


def _find_verified_hits(
    words: TokenizedTexts, index: _WindowIndex
) -> dict[int, tuple[list, set]]:
    """Return the matched word ranges and item ids of each text with hits, keyed by row index."""
    hasher = RollingHash(np.frombuffer(words.joined, np.uint8))
    remaining = words.remaining()
    hits = defaultdict(lambda: ([], set()))
    phrase_items = {}
    for size in index.sizes:
        start_idx = np.flatnonzero(remaining >= size)
        slots = index.hashes.get_indexer(
            hasher.of(words.starts[start_idx], words.starts[start_idx + size] - 1)
        )
        start_idx = start_idx[slots >= 0]
        slots = slots[slots >= 0]
        rows = np.searchsorted(words.first, start_idx, side="right") - 1
        for idx, slot, row, offset in np.column_stack(
            [start_idx, slots, rows, start_idx - words.first[rows]]
        ).tolist():
            phrase = words.phrase(idx, size)
            if phrase not in phrase_items:
                phrase_items[phrase] = index.items_with(phrase, slot)
            if phrase_items[phrase]:
                ranges, matched_ids = hits[row]
                ranges.append((offset, offset + size))
                matched_ids |= phrase_items[phrase]
    return hits


def _merge_spans(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    char_offsets = [
        word.span()
        for word in re.finditer(WORD_PATTERN, text.encode().lower().decode())
    ]
    spans = [
        (start, end, char_offsets[start][0], char_offsets[end - 1][1])
        for start, end in merged
    ]
    return [dict(zip(_SPAN_FIELDS, span, strict=True)) for span in spans]
