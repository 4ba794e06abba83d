"""As-of join: match each row to the nearest preceding and following events in its series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lotcast.operators.joins import join_lookup
from lotcast.operators.series import with_nearest_non_null


def join_as_of(
    df: DataFrame, time_col: str, events: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``<value_col>_before`` from the last event at or before ``time_col`` and ``<value_col>_after`` from the next.

    ``events`` must contain ``keys``, ``ts`` and ``value_col``. Timestamp ties resolve to the greatest value, and events
    with nulls are ignored. All rows of ``df`` are preserved, with null where no event matches.

    Rows and events are unioned into one timeline, so cost scales with the sum of their counts, not the product. The
    timeline has one entry per distinct timestamp and is chunked by hour, which spreads a hot key across many tasks.
    """
    lookup_times = df.select(*keys, col(time_col).alias("ts"))
    combined = lookup_times.unionByName(
        events.select(*keys, "ts", value_col), allowMissingColumns=True
    )
    timeline = (
        combined.dropna(subset=[*keys, "ts"])
        .groupBy(*keys, "ts")
        .agg(F.max(value_col).alias(value_col))
    )
    hour_chunk = expr("coalesce(unix_date(to_date(ts)) * 24L + hour(ts), 0)")
    nearest = with_nearest_non_null(timeline, keys, [value_col], hour_chunk)
    return join_lookup(
        df,
        nearest.selectExpr(
            *keys, f"ts AS {time_col}", f"{value_col}_before", f"{value_col}_after"
        ),
        [*keys, time_col],
    )
