"""Near-duplicate detection: SimHash fingerprints (Charikar, 2002), matched through Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints are within Hamming distance 2, one segment matches
exactly and the next differs in at most 2 bits, so it decodes to a shared codeword. A bucket key therefore combines a
segment with a codeword near the next segment. For distances up to 4, two segments differ in at most 2 bits each, and
both are decoded.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    first,
    flatten,
    lit,
    transform,
)

from lotcast.llm.blocks import block_udf
from lotcast.llm.components import connected_components
from lotcast.llm.corpus import text_key, sanitize_text
from lotcast.llm.golay import INDEX_BITS, WORD_BITS, find_nearby_codewords
from lotcast.llm.joins import join_skewed_groups, apply_dedup_decisions
from lotcast.llm.words import WHITE_SPACE, TokenizedTexts
from lotcast.llm.xxh64 import hash_byte_ranges
from lotcast.operators.joins import join_lookup
from lotcast.session import staged

HASH_SEED = 42
MAX_DISTANCE = 4

# Larger buckets skip the pairwise self-join and use midpoint candidates, with no loss of accuracy.
MAX_PAIRWISE_BUCKET_SIZE = 64

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

_BYTE_LSB_MASK = 0x0101010101010101


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a long: the bitwise majority of the XXH64 shingle hashes, including duplicates.

    A text shorter than ``shingle_words`` words is treated as one shingle. A text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, WHITE_SPACE)
        sizes = np.repeat(np.minimum(words.counts, shingle_words), words.counts)
        start = np.flatnonzero(words.remaining() >= sizes)
        hashes = hash_byte_ranges(
            words.joined,
            words.starts[start],
            words.starts[start + sizes[start]] - 1,
            HASH_SEED,
        )
        return pa.array(
            compute_majority_bits(hashes, np.searchsorted(start, words.first)).view(
                np.int64
            )
        )

    return block_udf(compute_fingerprints, "BIGINT")(text)


def compute_majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of the hashes in each group delimited by ``offsets``.

    Each byte of a sum is a counter for one bit position, so a pass counts eight positions at once. Sums cover chunks
    of at most 255 hashes so that the counters cannot overflow.
    """
    sizes = np.diff(offsets)
    non_empty = np.flatnonzero(sizes)
    chunk_starts = np.union1d(offsets[non_empty], np.arange(0, len(hashes), 255))
    first_chunks = np.searchsorted(chunk_starts, offsets[non_empty])
    result = np.zeros(len(sizes), np.uint64)
    for bit in range(8):
        bit_counts = (
            np.add.reduceat(hashes >> bit & _BYTE_LSB_MASK, chunk_starts)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        is_set = (
            2 * np.add.reduceat(bit_counts, first_chunks, dtype=np.int64)
            > sizes[non_empty, None]
        )
        result[non_empty] |= is_set.ravel().view(np.uint64) << bit
    return result


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``text_key``, ``fingerprint``, ``component_id`` (the group's smallest id), ``group_size`` and
    ``kept`` (true for the document with that id) for each input row. Null and empty texts are matched like any other.
    Null ids sort last, and ties are broken by ``text_key``. Rows with the same id and text are each counted and get
    the same result. Other columns are ignored. Long texts are not truncated, and empty input returns no rows.
    """
    simhash = fingerprint(sanitize_text(), shingle_words).alias("fingerprint")
    return group_fingerprints(
        staged(docs.select("doc_id", text_key().alias("text_key"), simhash)),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` group, with all columns unchanged."""
    return apply_dedup_decisions(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def group_fingerprints(df: DataFrame, max_distance: int) -> DataFrame:
    """Compute the :func:`find_near_duplicates` result from staged ``doc_id``, ``text_key`` and ``fingerprint`` rows.

    Fingerprints are deduplicated first, so exact duplicates add no cost to the search.
    """
    sort_key = expr("struct(doc_id IS NULL AS has_no_id, doc_id, text_key)")
    distinct = staged(
        df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("group_size")
        )
    )
    roots = connected_components(
        find_fingerprint_edges(distinct.select("fingerprint"), max_distance)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("group_size").alias("group_size")
    )
    group_lookup = staged(
        join_lookup(with_roots.select("fingerprint", "root"), groups, ["root"]).drop(
            "root"
        )
    )
    return join_skewed_groups(df, group_lookup, "fingerprint").select(
        "doc_id",
        "text_key",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
        (sort_key == col("first")).alias("kept"),
    )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_pairwise_size: int = MAX_PAIRWISE_BUCKET_SIZE,
) -> DataFrame:
    """Return verified (``fingerprint``, ``other``) edges connecting all distinct fingerprints within the distance."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Fingerprints can be linked at 0 to {MAX_DISTANCE} bits.")

    @arrow_udf("ARRAY<BIGINT>")
    def keys_udf(values: pa.Array) -> pa.Array:
        keys = compute_bucket_keys(values.to_numpy(), max_distance)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    keyed = fingerprints.select(
        "fingerprint",
        explode_outer(array_distinct(keys_udf("fingerprint"))).alias("key"),
    )
    members = staged(
        join_lookup(
            keyed, keyed.groupBy("key").count().filter("count > 1"), ["key"], "inner"
        )
    )
    small_buckets = members.filter(col("count") <= max_pairwise_size).drop("count")
    pairs = small_buckets.join(
        small_buckets.withColumnRenamed("fingerprint", "other"), "key"
    ).filter("fingerprint > other")
    large_bucket_members = (
        members.filter(col("count") > max_pairwise_size)
        .select("fingerprint")
        .distinct()
    )
    candidates = pairs.drop("key").unionByName(
        _find_midpoint_candidates(large_bucket_members, max_distance)
    )
    return candidates.filter(
        f"bit_count(fingerprint ^ other) BETWEEN 1 AND {max_distance}"
    )


def compute_bucket_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return one row of bucket keys per fingerprint, possibly with duplicates.

    Any two fingerprints within ``max_distance`` share at least one key.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [find_nearby_codewords(segment) for segment in segments]
    keys = []
    for index, segment in enumerate(segments):
        prefixes = index << WORD_BITS | (
            segment[:, None] if max_distance <= 2 else codewords[index]
        )
        combined = (
            prefixes[:, :, None] << INDEX_BITS
            | codewords[(index + 1) % len(segments)][:, None, :]
        )
        keys.append(combined.reshape(len(fingerprints), -1))
    return np.hstack(keys)


def _find_midpoint_candidates(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Generate candidate pairs for large buckets. The pair count is linear in the number of fingerprints.

    Two fingerprints within ``max_distance`` are both within half that distance of some midpoint. The fingerprint
    nearest to that midpoint is then close enough to both, so each only needs to be compared with it.
    """
    flip_masks = array(
        lit(0).cast("long"), *(expr(f"shiftleft(1L, {bit})") for bit in range(64))
    )
    neighbors = array("fingerprint")
    for _ in range((max_distance + 1) // 2):
        neighbors = array_distinct(
            flatten(
                transform(
                    neighbors,
                    lambda x: transform(flip_masks, lambda mask: x.bitwiseXOR(mask)),
                )
            )
        )
    nearest_first = Window.partitionBy("midpoint").orderBy(
        expr("bit_count(fingerprint ^ midpoint)"), "fingerprint"
    )
    midpoints = fingerprints.select(
        "fingerprint", explode_outer(neighbors).alias("midpoint")
    )
    return midpoints.select(
        "fingerprint", first("fingerprint").over(nearest_first).alias("other")
    )
