"""Exact deduplication using a cuckoo filter index. Texts are compared after ASCII lower-casing.

A digest that misses the filter is guaranteed to be new, so its text is never compared. Only texts whose digests hit
the filter are shuffled, grouped by digest and verified by content.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    first,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from lotcast.llm.blocks import block_udf
from lotcast.llm.corpus import lower_ascii, text_key, sanitize_text
from lotcast.llm.digest_index import DigestIndex
from lotcast.llm.joins import (
    broadcast_if_small,
    join_skewed_groups,
    apply_dedup_decisions,
)
from lotcast.session import staged


def compute_digests(docs: DataFrame) -> DataFrame:
    """Compute and stage each row's ``doc_id``, ``text_key`` and SHA-256 ``digest`` for a :class:`DigestIndex`."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [hashlib.sha256(content.lower()).digest() for content in contents],
            pa.binary(),
        )

    digest = block_udf(hash_texts, "BINARY")(sanitize_text())
    return staged(
        docs.select("doc_id", text_key().alias("text_key"), digest.alias("digest"))
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for each row.

    In each duplicate group, the row with the largest id is kept. Null and empty texts are treated as equal. Null ids
    sort first, and ties are broken by ``text_key``. Rows with the same id and text are all counted and get the same
    result. Other columns are ignored. Long texts are never truncated, and empty input returns no rows.
    """
    digests = compute_digests(docs)
    hits = DigestIndex.empty(docs.sparkSession).insert(digests).hits()
    row_key = struct("doc_id", "text_key")
    by_content = (
        _fetch_hit_contents(docs, digests, hits)
        .groupBy("digest", "content")
        .agg(F.max(row_key).alias("keeper"), count("*").alias("group_size"))
    )
    groups = by_content.groupBy("digest").agg(
        _fail_on_collision("keeper"), _fail_on_collision("group_size")
    )
    canonical_key = coalesce("keeper", row_key)
    return join_skewed_groups(digests, staged(groups), "digest").select(
        "doc_id",
        "text_key",
        "digest",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == row_key).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row per distinct text, as chosen by :func:`find_exact_duplicates`, with columns unchanged."""
    return apply_dedup_decisions(docs, find_exact_duplicates(docs))


def drop_indexed_duplicates(
    new_docs: DataFrame,
    index: DigestIndex,
    live_docs: DataFrame,
    live_digests: DataFrame,
) -> DataFrame:
    """Drop rows of ``new_docs`` whose text is already in ``live_docs``, keeping all columns and in-batch duplicates.

    ``live_digests`` is the output of :func:`compute_digests` for ``live_docs``, and ``index`` must hold those digests.
    """
    new_digests = compute_digests(new_docs)
    hits = staged(index.probe(new_digests))
    live_contents = (
        _fetch_hit_contents(live_docs, live_digests, hits)
        .select("digest", "content")
        .distinct()
    )
    candidates = (
        _fetch_hit_contents(new_docs, new_digests, hits).drop("doc_id").distinct()
    )
    duplicates = staged(
        candidates.join(live_contents, ["digest", "content"], "semi").select(
            "text_key", "digest"
        )
    )
    keyed_docs = new_docs.select(
        text_key().alias("text_key"),
        _compute_text_digest().alias("digest"),
        struct("*").alias("row"),
    )
    return keyed_docs.join(
        broadcast_if_small(duplicates), ["text_key", "digest"], "anti"
    ).select("row.*")


def _compute_text_digest() -> Column:
    return unhex(sha2(lower_ascii(sanitize_text()), 256))


def _fetch_hit_contents(
    docs: DataFrame, digests: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``digest`` and normalised ``content`` for the documents matching ``hits``."""
    hit_keys = staged(
        digests.join(broadcast_if_small(hits), "digest", "semi")
        .select("text_key")
        .distinct()
    )
    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    return texts.join(broadcast_if_small(hit_keys), "text_key", "semi").select(
        "doc_id",
        "text_key",
        _compute_text_digest().alias("digest"),
        lower_ascii(sanitize_text()).alias("content"),
    )


def _fail_on_collision(column: str) -> Column:
    """Return the single value of ``column`` per digest. A SHA-256 collision fails the job to prevent data loss."""
    collision_error = raise_error(
        lit("Two different texts have the same SHA-256 digest.")
    )
    return when(count("*") == 1, first(column)).otherwise(collision_error).alias(column)
