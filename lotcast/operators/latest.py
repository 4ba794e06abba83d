"""Deduplication: select one row per key from duplicates and corrections.

These operators use aggregations rather than windows. With map-side partial aggregation, even a key with a billion
duplicates shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, xxhash64

from lotcast.session import staged

# Maximum number of duplicate-key hashes to broadcast, at about 40 bytes each.
MAX_BROADCAST_REPEATS = 1_000_000


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row, nulls included, with the greatest ``order_by`` per key. Tied rows must be identical."""
    return _select_one_per_key(df, keys, order_by, "max_by")


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the smallest ``order_by`` per key."""
    return _select_one_per_key(df, keys, order_by, "min_by")


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Numeric columns allow hash aggregation; a struct forces sort-based aggregation.
        agg_exprs = (
            expr(f"{agg_func}({name}, {order_by[0]}) AS {name}") for name in value_cols
        )
        return df.groupBy(*keys).agg(*agg_exprs).selectExpr(*df.columns)
    row_agg = expr(
        f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _row"
    )
    return (
        df.groupBy(*keys)
        .agg(row_agg)
        .selectExpr(*(name if name in keys else f"_row.{name}" for name in df.columns))
    )


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows of a stored table as a DataFrame that is cheap to read repeatedly.

    Only rows with duplicate ``keys`` can be duplicates. Those keys are found by hash, and only their rows are shuffled
    and staged; the rest are read from the source. If there are too many hashes to broadcast, all rows are staged.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    duplicate_hashes = staged(
        df.groupBy(key_hash).count().filter("count > 1").select("_hash")
    )
    if duplicate_hashes.count() > MAX_BROADCAST_REPEATS:
        return staged(df.distinct())
    hashed = df.select("*", key_hash)
    unique_rows, possible_duplicates = (
        hashed.join(broadcast(duplicate_hashes), "_hash", how).drop("_hash")
        for how in ("anti", "semi")
    )
    return unique_rows.union(staged(possible_duplicates.distinct()))


def with_is_current(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Add ``is_current``, which is true if the row has the highest ID for its key in ``versions``.

    Joining on the ID rather than the key avoids skew from keys with many corrections.
    """
    current_ids = (
        versions.groupBy(*keys)
        .agg(F.max(id_col).alias(id_col))
        .selectExpr(id_col, "true AS is_current")
    )
    return df.join(current_ids, id_col, "left").fillna({"is_current": False})
