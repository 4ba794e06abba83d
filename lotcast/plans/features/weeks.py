"""Helpers for Monday-to-Sunday weeks, the unit of incremental updates for the feature and station series stores."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, expr, isnull, xxhash64

from lotcast.operators.joins import join_lookup

WEEK = timedelta(weeks=1)


def truncate_to_week(time_col: str) -> Column:
    """Truncate a timestamp or date to Monday 00:00, aliased as ``week_start``."""
    return expr(
        f"CAST(trunc(to_date({time_col}), 'week') AS TIMESTAMP_NTZ) AS week_start"
    )


def collect_week_starts(weeks: DataFrame) -> list[datetime]:
    """Collect the distinct ``week_start`` values. The result is small: at most one value per calendar week."""
    return [row.week_start for row in weeks.select("week_start").distinct().collect()]


def filter_by_weeks(df: DataFrame, weeks: DataFrame, key_col: str) -> DataFrame:
    """Return the rows whose ``key_col`` and week of ``ts`` match a row in ``weeks``."""
    join_keys = [key_col, "week_start"]
    with_week_df = df.select("*", truncate_to_week("ts"))
    return join_lookup(
        with_week_df, weeks.select(join_keys), join_keys, "left_semi"
    ).drop("week_start")


def checksum_rows(distinct_df: DataFrame) -> Column:
    """Return an aggregate expression that computes an order-independent checksum of distinct rows."""
    # Spark's hash functions skip nulls, so without the null flags a value could shift to the next column undetected.
    return bit_xor(xxhash64(*distinct_df.columns, *map(isnull, distinct_df.columns)))
