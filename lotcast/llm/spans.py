"""Span replacement for text columns."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, size, when

from lotcast.llm.blocks import block_udf
from lotcast.llm.corpus import sanitize_text


def replace_spans(spans_col: str, replacement: str) -> Column:
    """Return ``text`` with each span in ``spans_col`` replaced by ``replacement``. Texts without spans are unchanged.

    Spans are structs with ``start`` and ``end`` code point offsets, sorted by start. ``replacement`` is a format string
    that may reference span fields. Overlapping spans are merged and replaced once, using the first span's fields.
    """

    def replace_in_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], replacement.format(**span)]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def replace_block(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(replace_in_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return when(
        size(spans_col) > 0,
        block_udf(replace_block, "STRING")(sanitize_text(), spans_col),
    ).otherwise(col("text"))
