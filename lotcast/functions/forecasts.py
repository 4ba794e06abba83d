"""Forecast horizons, integer vehicle counts and capacity alerts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lotcast.functions.sql_text import try_cast_int_sql

# Maximum lead time for each horizon, in hours.
HORIZON_HOURS = {"vshort": 6, "short": 3 * 24, "mid": 10 * 24}
MAX_HORIZON_HOURS = max(HORIZON_HOURS.values())

# Inclusive alert thresholds: vehicle count for a full slot and daily mean for a busy day.
FULL_LOT_THRESHOLD = 200
BUSY_DAY_THRESHOLD = 150

# Weekday labels as displayed at the sites, starting with Monday.
WEEKDAY_LABELS = ("월", "화", "수", "목", "금", "토", "일")


def truncate_prediction(prediction: str) -> Column:
    """Truncate a prediction toward zero to a BIGINT, returning null if it does not fit."""
    return expr(f"if({prediction} < {2**63}D, try_cast({prediction} AS BIGINT), NULL)")


def average_predictions(prediction: str) -> Column:
    """Aggregate non-null predictions into a truncated mean. Returns null on INT overflow or any value beyond 1e16.

    The sum uses decimals so that floating-point error and row order cannot change the truncated result.
    """
    as_decimal = f"try_cast({prediction} AS DECIMAL(28, 12))"
    return expr(
        try_cast_int_sql(
            f"if(count({as_decimal}) = count(*), sum({as_decimal}) DIV count(*), NULL)"
        )
    )


def is_full(vehicle_count: str) -> Column:
    """Check whether a slot's vehicle count reaches the full-lot alert threshold."""
    return expr(f"{vehicle_count} >= {FULL_LOT_THRESHOLD}")


def is_busy(mean_vehicle_count: str) -> Column:
    """Check whether a day's mean vehicle count reaches the busy-day alert threshold."""
    return expr(f"{mean_vehicle_count} >= {BUSY_DAY_THRESHOLD}")


def select_horizon(lead_seconds: str) -> Column:
    """Map a lead time to its forecast horizon, or to ``unknown``, ``past`` or ``too_far`` if none applies."""
    cases = " ".join(
        f"WHEN {lead_seconds} <= {hours * 3600} THEN '{name}'"
        for name, hours in HORIZON_HOURS.items()
    )
    return expr(f"""CASE WHEN {lead_seconds} IS NULL THEN 'unknown'
                 WHEN {lead_seconds} < 0 THEN 'past'
                 {cases}
                 ELSE 'too_far' END""")


def weekday_label(weekday_no: str) -> Column:
    """Return the display label for a weekday number, or null if it is outside 0 to 6."""
    return expr(f"get(array{WEEKDAY_LABELS!r}, {weekday_no})")
