"""Joins that handle data skew, where one duplicate group accounts for a large share of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, count, desc, struct

from lotcast.llm.corpus import text_key
from lotcast.session import staged

MAX_BROADCAST_ROWS = 500_000
LARGEST_GROUPS = 2_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows; otherwise leave it to a shuffle join.

    ``df`` should be staged and have only a few fixed-width columns.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_skewed_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left-join ``rows`` with ``groups``, which has one fixed-width row per ``key`` and a ``group_size`` column.

    The largest groups use a broadcast join, so rows with hot keys are never shuffled. Both inputs are read twice, so
    they should be staged.
    """
    hot_keys_df = broadcast(
        groups.orderBy(desc("group_size"), key).limit(LARGEST_GROUPS)
    )
    return rows.join(hot_keys_df, key).unionByName(
        rows.join(hot_keys_df, key, "anti").join(groups, key, "left")
    )


def apply_dedup_decisions(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one copy of each row in ``docs_df`` that ``decisions_df`` marks as kept.

    ``decisions_df`` has ``doc_id``, ``text_key`` and ``kept`` for each input row. Only dropped or duplicated keys are
    joined, so the text is not shuffled as long as those keys are few enough to broadcast.
    """
    exceptions_df = staged(
        decisions_df.groupBy("doc_id", "text_key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
        .select(struct("doc_id", "text_key").alias("identity"), "kept")
    )
    keyed_df = docs_df.select(
        struct("doc_id", text_key().alias("text_key")).alias("identity"),
        struct("*").alias("row"),
    )
    deduped_df = keyed_df.join(broadcast_if_small(exceptions_df), "identity", "anti")
    duplicate_keys_df = exceptions_df.filter("kept")
    if not duplicate_keys_df.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                broadcast_if_small(duplicate_keys_df), "identity", "semi"
            ).dropDuplicates(["identity"])
        )
    return deduped_df.select("row.*")
