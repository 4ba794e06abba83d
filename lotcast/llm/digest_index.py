"""An index of live document digests, stored as a table of cuckoo filters with one row per shard.

The index is immutable: inserts and deletes return a new index, staged to shared storage, and the old one stays valid.
To persist an index, write out its ``shards`` and record its ``shard_count``.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lotcast.llm.cuckoo import CuckooFilter, DigestShard
from lotcast.session import get_parallelism, staged

KEYS_PER_SHARD = 100_000

_SHARD_SCHEMA = "shard BIGINT, slots BINARY, digests ARRAY<BINARY>, copies ARRAY<BIGINT>, hits ARRAY<BINARY>"


@dataclass(frozen=True)
class DigestIndex:
    """A sharded, reference-counted index of digests.

    Each shard stores the filter's ``slots``, the exact ``digests`` with their counts in ``copies``, and the ``hits``
    from the last update. The methods take a DataFrame with a binary ``digest`` column and one row per occurrence.
    """

    shards: DataFrame
    shard_count: int
    keys_per_shard: int = KEYS_PER_SHARD

    @classmethod
    def empty(
        cls, spark: SparkSession, keys_per_shard: int = KEYS_PER_SHARD
    ) -> "DigestIndex":
        """Create an empty index."""
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet(),
            get_parallelism(spark),
            keys_per_shard,
        )

    def insert(self, df: DataFrame) -> "DigestIndex":
        """Return a new index with these occurrences added, resharding first if the shards would grow too large."""
        existing = self.shards.selectExpr(
            "inline(arrays_zip(digests, copies)) AS (digest, copies)"
        )
        required_shards = math.ceil(
            (existing.count() + df.count()) / self.keys_per_shard
        )
        index = self
        if required_shards > self.shard_count:
            index = DigestIndex(
                self.shards.limit(0),
                max(required_shards, 2 * self.shard_count),
                self.keys_per_shard,
            )
            index = index._changed(existing)
        return index._changed(_preaggregate_digests(df))

    def delete(self, df: DataFrame) -> "DigestIndex":
        """Return a new index with these occurrences removed. A digest stays live while its count is positive."""
        return self._changed(
            _preaggregate_digests(df).withColumn("copies", -col("copies"))
        )

    def hits(self) -> DataFrame:
        """Return the digests that hit a filter during the last insert: all duplicates, plus a few false positives."""
        return self.shards.selectExpr("explode(hits) AS digest")

    def probe(self, df: DataFrame) -> DataFrame:
        """Return the digests in ``df`` that hit a filter: all live digests, plus a few false positives.

        Only the filters are read, not the stored keys.
        """

        def probe_shard(state: pa.Table, queries: pa.Table) -> pa.Table:
            cuckoo_filter = (
                CuckooFilter(state["slots"][0].as_py())
                if state.num_rows
                else CuckooFilter.empty()
            )
            matches = [
                digest
                for digest in queries["digest"].unique().to_pylist()
                if digest in cuckoo_filter
            ]
            return pa.table({"digest": pa.array(matches, pa.binary())})

        filters = self.shards.select("shard", "slots").groupBy("shard")
        return filters.cogroup(
            self._placed(_preaggregate_digests(df)).groupBy("shard")
        ).applyInArrow(probe_shard, "digest BINARY")

    def _placed(self, changes: DataFrame) -> DataFrame:
        return changes.withColumn(
            "shard", pmod(xxhash64("digest"), lit(self.shard_count))
        )

    def _changed(self, changes: DataFrame) -> "DigestIndex":
        cogrouped = (
            self.shards.drop("hits")
            .groupBy("shard")
            .cogroup(self._placed(changes).groupBy("shard"))
        )
        shards = staged(cogrouped.applyInArrow(_update_shard, _SHARD_SCHEMA))
        return DigestIndex(shards, self.shard_count, self.keys_per_shard)


def _preaggregate_digests(df: DataFrame) -> DataFrame:
    """Pre-aggregate digest counts within each task, so that a hot key shuffles only a few rows to its shard."""

    def count_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            counts.update(batch["digest"].to_pylist())
            if len(counts) >= KEYS_PER_SHARD:
                yield pa.record_batch(
                    {"digest": list(counts), "copies": list(counts.values())}
                )
                counts.clear()
        if counts:
            yield pa.record_batch(
                {"digest": list(counts), "copies": list(counts.values())}
            )

    return df.select("digest").mapInArrow(count_digests, "digest BINARY, copies BIGINT")


def _update_shard(
    key: tuple[pa.Scalar, ...], state: pa.Table, changes: pa.Table
) -> pa.Table:
    shard = DigestShard(CuckooFilter.empty(), {})
    hits = set()
    for row in state.to_pylist():
        shard = DigestShard(
            CuckooFilter(row["slots"]),
            dict(zip(row["digests"], row["copies"], strict=True)),
        )
    for digest, delta in zip(
        changes["digest"].to_pylist(), changes["copies"].to_pylist(), strict=True
    ):
        if delta < 0:
            shard.delete(digest, -delta)
        elif shard.insert(digest, delta):
            hits.add(digest)
    return pa.table(
        {
            "shard": [key[0].as_py()],
            "slots": [shard.members.slots.tobytes()],
            "digests": pa.array([list(shard.copies)], pa.list_(pa.binary())),
            "copies": pa.array([list(shard.copies.values())], pa.list_(pa.int64())),
            "hits": pa.array([sorted(hits)], pa.list_(pa.binary())),
        }
    )
