"""Sharding by extendible hashing (Fagin et al., 1979), using only built-in Spark functions.

A *bucket* holds the documents that share a hash prefix. Starting from a single bucket, each one splits on the next bit
only if it exceeds the byte limit. As the corpus grows, a shard therefore either keeps its documents or is split, and
no document moves to another branch.

A bucket ID is a leading 1 followed by the prefix bits, and the shard name is that ID in binary.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    floor,
    lit,
    octet_length,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from lotcast.llm.corpus import sanitize_text
from lotcast.llm.joins import broadcast_if_small
from lotcast.operators.joins import join_lookup
from lotcast.session import get_parallelism, staged

MAX_SHARD_BYTES = 64 << 20
BYTES_PER_WRITER = 256 << 20
ID_BYTES = 8

_HASH_BITS = 62
_SPARE_BITS = 2
_BITS_PER_SUBLEVEL = 12
_PAGES_PER_SALT_BUCKET = 8


@dataclass(frozen=True)
class ShardDirectory:
    """A mapping from hash prefixes to buckets. ``levels`` maps each prefix length, in bits, to its entries.

    An entry has a ``prefix``, the total ``bytes`` under it and a ``bucket``, which is null if a deeper level resolves
    it. Deeper levels exist only for the few prefixes that need them, so one deep split doesn't double the directory.
    """

    max_bytes: int
    total_bytes: int
    levels: dict[int, DataFrame]
    has_overflow: bool


def compute_document_bytes() -> Column:
    """Return the document size counted against the byte limit: its UTF-8 text plus its ID."""
    return octet_length(sanitize_text()).cast("long") + ID_BYTES


def build_directory(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES
) -> ShardDirectory:
    """Split buckets until each fits in ``max_bytes`` or holds a single hash. Only per-prefix sizes are shuffled."""
    if max_bytes <= 0:
        raise ValueError("The byte limit has to be positive.")
    pending = staged(
        docs.select(
            _compute_hash_address().alias("address"),
            compute_document_bytes().alias("bytes"),
        )
    )
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 1
    min_depth = 0
    bits = max(math.ceil(math.log2(total_bytes / max_bytes)), 0) + _SPARE_BITS
    levels, has_overflow = {}, False
    while True:
        levels[bits] = entries = staged(
            _build_directory_entries(pending, min_depth, bits, max_bytes)
        )
        num_oversized, num_resolved = (
            entries.filter(col("bytes") > max_bytes)
            .agg(count("*"), count("bucket"))
            .first()
        )
        has_overflow |= num_resolved > 0
        if num_resolved == num_oversized:
            return ShardDirectory(max_bytes, total_bytes, levels, has_overflow)
        unresolved_prefixes = broadcast_if_small(
            entries.filter("bucket IS NULL").select("prefix")
        )
        pending = pending.join(
            unresolved_prefixes, _extract_hash_prefix(bits) == col("prefix"), "semi"
        )
        min_depth = bits + 1
        bits = min(bits + _BITS_PER_SUBLEVEL, _HASH_BITS)


def assign_shards(docs: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Add or replace ``shard`` on the documents that ``directory`` was built from, keeping duplicates and nulls.

    Rows with the same ID and text share a hash and can't be split. If they alone exceed the limit, they go to numbered
    overflow pages of their bucket. A shard exceeds the limit only if it holds a single oversized document. The page
    assigned to each duplicate depends on the input partitioning.
    """
    df = docs.drop("shard").select(
        struct("*").alias("row"),
        _compute_hash_address().alias("address"),
        compute_document_bytes().alias("size"),
        lit(None).cast("STRUCT<bucket: BIGINT, bytes: BIGINT>").alias("entry"),
    )
    for bits, entries in directory.levels.items():
        resolved_entries = entries.filter("bucket IS NOT NULL").selectExpr(
            "prefix", "struct(bucket, bytes) AS found"
        )
        df = df.join(
            broadcast_if_small(resolved_entries),
            _extract_hash_prefix(bits) == col("prefix"),
            "left",
        )
        df = df.withColumn("entry", coalesce("entry", "found")).drop("prefix", "found")
    df = df.withColumn("shard", F.bin("entry.bucket"))
    if directory.has_overflow:
        is_overflow = col("entry.bytes") > directory.max_bytes
        df = df.filter(~is_overflow).union(
            _assign_overflow_pages(df.filter(is_overflow), directory.max_bytes)
        )
    return df.select("row.*", "shard")


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = MAX_SHARD_BYTES,
    bytes_per_writer: int = BYTES_PER_WRITER,
) -> DataFrame:
    """Write one Parquet file per shard to ``<path>/shard=<name>/``, and return the rows as stored.

    The number of write tasks scales with the corpus, so that none handles much more than ``bytes_per_writer`` or one
    shard. ``path`` must not exist yet. An empty table produces no shards.
    """
    spark = docs.sparkSession
    directory = build_directory(docs, max_bytes)
    sharded_docs = assign_shards(docs, directory)
    bits = math.ceil(
        math.log2(max(directory.total_bytes / bytes_per_writer, get_parallelism(spark)))
    )
    sharded_docs.repartitionById(
        1 << bits, _compute_writer_partition(bits)
    ).write.partitionBy("shard").parquet(path)
    return spark.read.schema(sharded_docs.schema).parquet(path)


def _compute_writer_partition(bits: int) -> Column:
    """Partition shards by their leading prefix bits, which spreads bytes evenly. Overflow pages are hashed instead."""
    prefix_sql = f"int(conv(rpad(shard, {bits + 1}, '0'), 2, 10))"
    return expr(
        f"pmod(if(contains(shard, '-'), hash(shard), {prefix_sql}), {1 << bits})"
    )


def _compute_hash_address() -> Column:
    """Return the ID of the deepest bucket that a document could belong to."""
    return shiftrightunsigned(xxhash64("doc_id", sanitize_text()), 64 - _HASH_BITS) + (
        1 << _HASH_BITS
    )


def _extract_hash_prefix(bits: int) -> Column:
    return shiftright("address", _HASH_BITS - bits)


def _build_directory_entries(
    pending: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map each ``bits``-bit prefix to its shallowest ancestor bucket, from ``min_depth`` on, that needs no split."""
    aggs = [
        F.sum("bytes").alias("bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    df = pending.withColumns(
        {
            "prefix": _extract_hash_prefix(bits),
            "lowest": col("address"),
            "highest": col("address"),
        }
    )
    ancestors_sql = f"explode(transform(sequence(0, {bits - min_depth}), up -> shiftright(prefix, up))) AS bucket"
    ancestors = df.groupBy("prefix").agg(*aggs).selectExpr("*", ancestors_sql)
    no_split_sql = f"bytes <= {max_bytes} OR lowest = highest AS stays_whole"
    buckets = ancestors.groupBy("bucket").agg(*aggs).selectExpr("bucket", no_split_sql)
    shallowest_bucket = expr("min(if(stays_whole, bucket, NULL)) AS bucket")
    return (
        join_lookup(ancestors, buckets, ["bucket"])
        .groupBy("prefix", "bytes")
        .agg(shallowest_bucket)
    )


def _assign_overflow_pages(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Salt duplicate rows by input partition ID, then fill each salt bucket's overflow pages sequentially."""
    num_salt_buckets = ceil(col("entry.bytes") / (max_bytes * _PAGES_PER_SALT_BUCKET))
    row_index = (
        row_number().over(Window.partitionBy("address", "lane").orderBy("address")) - 1
    )
    page = floor(row_index / expr(f"greatest({max_bytes} DIV size, 1)"))
    salted = duplicates.withColumn("lane", spark_partition_id() % num_salt_buckets)
    return salted.withColumn("shard", concat_ws("-", "shard", "lane", page)).drop(
        "lane"
    )
