"""Training rows and input features for each horizon's model.

A model may only use what is known at its lead time: air quality measurements hours ahead, only air quality grades
days ahead, and just daily temperature, rain and snow a week ahead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    expr,
    grouping,
    lit,
    nullif,
    transform,
)

from lotcast.errors import LotcastError
from lotcast.functions.clock import time_field_sql, extract_time_fields
from lotcast.functions.opening_hours import within_hours, within_hours_sql
from lotcast.schemas import AIR_GRADES, AIR_MEASURES, BOOKING_COLUMNS, WEATHER_MEASURES

_CALENDAR_COLUMNS = ("month_no", "weekday_no", "hour_no")
DAILY_WEATHER_AGGREGATES = {"temp_c": avg, "rainfall_mm": F.sum, "snowfall_cm": F.sum}

# Each model also has one binary feature per holiday name.
HORIZON_COLUMNS = {
    "vshort": (
        *_CALENDAR_COLUMNS,
        "is_holiday",
        *BOOKING_COLUMNS,
        *WEATHER_MEASURES,
        *AIR_MEASURES,
    ),
    "short": (
        *_CALENDAR_COLUMNS,
        "is_holiday",
        *BOOKING_COLUMNS,
        *WEATHER_MEASURES,
        *AIR_GRADES,
    ),
    "mid": (
        *_CALENDAR_COLUMNS,
        "minute_no",
        "is_holiday",
        *BOOKING_COLUMNS,
        *DAILY_WEATHER_AGGREGATES,
    ),
}

# A calendar has a few dozen holiday names. A much higher cardinality means the column holds the wrong data.
MAX_HOLIDAY_NAMES = 10_000


def get_input_columns(horizon: str, by_half_hour: bool) -> list[str]:
    """Return a horizon's feature columns. ``by_half_hour`` appends ``minute_no``, which every request and slot has."""
    return list(
        dict.fromkeys([*HORIZON_COLUMNS[horizon], *["minute_no"] * by_half_hour])
    )


def filter_operating_hours(slots: DataFrame) -> DataFrame:
    """Add the time fields and keep only the slots within operating hours."""
    return slots.withColumns(extract_time_fields()).filter(within_hours())


def build_daily_weather_columns(*extra_partition_columns: str) -> dict[str, Column]:
    """Build window aggregates for mean temperature and total rain and snow per site and ``slot_date``."""
    # Ordering the window fixes the summation order, so the same rows always produce the same features.
    day_window = Window.partitionBy(
        "site_id", "slot_date", *extra_partition_columns
    ).orderBy("ts")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        measure: agg_func(measure).over(full_day_window)
        for measure, agg_func in DAILY_WEATHER_AGGREGATES.items()
    }


def prepare_horizon_rows(slots: DataFrame, horizon: str) -> DataFrame:
    """Apply the horizon's row filter and derived columns to ``slots`` (one row per site and ``ts``)."""
    if horizon == "mid":
        return filter_operating_hours(slots).withColumns(build_daily_weather_columns())
    return slots.withColumns(extract_time_fields())


def build_horizon_sql(horizon: str, columns: Sequence[str]) -> str:
    """Build the ``SQLTransformer`` equivalent of :func:`prepare_horizon_rows`. It adds the features as struct ``_row``."""
    expressions, predicate = time_field_sql(), "true"
    if horizon == "mid":
        day_window = "PARTITION BY site_id, to_date(ts) ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        expressions |= {
            measure: f"{agg_func.__name__}({measure}) OVER ({day_window})"
            for measure, agg_func in DAILY_WEATHER_AGGREGATES.items()
        }
        predicate = within_hours_sql(
            expressions["weekday_no"], expressions["minute_of_day"]
        )
    fields = ", ".join(
        f"{expressions.get(column, column)} AS {column}" for column in columns
    )
    return f"SELECT *, struct({fields}, holiday_name) AS _row FROM __THIS__ WHERE {predicate}"


def holiday_vocabulary(rows: DataFrame) -> list[str]:
    """Return the distinct non-empty holiday names in ``rows``, sorted by code point."""
    name_rows = (
        rows.select("holiday_name")
        .filter("holiday_name != ''")
        .distinct()
        .take(MAX_HOLIDAY_NAMES + 1)
    )
    return _validate_vocabulary([row.holiday_name for row in name_rows])


def collect_vocabulary_and_aggregates(
    rows: DataFrame, aggregates: Sequence[Column]
) -> tuple[list[str], tuple]:
    """Collect the :func:`holiday_vocabulary` and global aggregates in one pass. Both are empty if there are no rows."""
    rollup_df = rows.rollup("holiday_name").agg(
        grouping("holiday_name").alias("is_total"), *aggregates
    )
    # Besides the holiday names, the rollup has rows for the grand total, null and the empty string.
    groups = rollup_df.take(MAX_HOLIDAY_NAMES + 4)
    vocabulary = _validate_vocabulary(
        [group.holiday_name for group in groups if group.holiday_name]
    )
    return vocabulary, next((group[2:] for group in groups if group.is_total), ())


def _validate_vocabulary(names: Sequence[str]) -> list[str]:
    if len(names) > MAX_HOLIDAY_NAMES:
        raise LotcastError(
            f"holiday_name has more than {MAX_HOLIDAY_NAMES} values, too many for one input each."
        )
    return sorted(names)


def _to_array_literal(vocabulary: Sequence[str]) -> Column:
    return lit(list(vocabulary)).cast("ARRAY<STRING>")


def holiday_index(vocabulary: Sequence[str]) -> Column:
    """Return the zero-based index of ``holiday_name`` in the vocabulary, or null if it isn't found."""
    return (
        nullif(
            array_position(_to_array_literal(vocabulary), col("holiday_name")), lit(0)
        ).cast("int")
        - 1
    )


def holiday_flags(vocabulary: Sequence[str]) -> Column:
    """One-hot encode ``holiday_name`` against the vocabulary. A null, empty or unknown name gives all zeros."""
    return transform(
        _to_array_literal(vocabulary),
        lambda name: name.eqNullSafe(col("holiday_name")).cast("int"),
    )


def get_input_names(columns: Sequence[str], vocabulary: Sequence[str]) -> list[str]:
    """Return a model's feature names in order: its columns, then its holiday flags."""
    return [*columns, *(f"holiday={name}" for name in vocabulary)]


def stand_in(column: str) -> Column:
    """Build the aggregate used to impute a column's nulls: its mean, or 0 if it is all null.

    Values are rounded to integer tenths, which sum exactly, so the result doesn't depend on partitioning.
    """
    return expr(f"coalesce(avg(rint({column} * 10D)) / 10, 0)")
