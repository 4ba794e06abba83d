"""Day types and their operating, booking and chart hours."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lotcast.functions.sql_text import parse_minute_of_day

# Start (inclusive) and end (exclusive) by day type. On days off, only the 24-hour emergency room is open.
OPERATING_HOURS = {
    "weekday": ("08:00", "19:00"),
    "saturday": ("08:00", "13:00"),
    "off": ("00:00", "24:00"),
}
BOOKABLE_HOURS = {"weekday": ("09:00", "19:00"), "saturday": ("09:00", "13:00")}
DAY_CHART_HOURS = {**BOOKABLE_HOURS, "off": ("00:00", "24:00")}


def case_by_day_type_sql(
    weekday: str, saturday: str, off: str, weekday_no: str = "weekday_no"
) -> str:
    """Build a CASE expression that branches on day type. Sundays and holidays are days off."""
    return f"""CASE WHEN is_holiday = 1 OR {weekday_no} = 6 THEN {off}
                    WHEN {weekday_no} = 5 THEN {saturday}
                    ELSE {weekday} END"""


def classify_day_type() -> Column:
    """Classify a day as ``weekday``, ``saturday`` or ``off``."""
    return expr(case_by_day_type_sql("'weekday'", "'saturday'", "'off'"))


def day_off_flag() -> Column:
    """Return 1 for Sundays and holidays, and 0 otherwise."""
    return expr(case_by_day_type_sql("0", "0", off="1"))


def within_hours_sql(
    weekday_no: str,
    minute_of_day: str,
    hours: Mapping[str, tuple[str, str]] = OPERATING_HOURS,
) -> str:
    """Build a predicate for slots within their day type's hours. It is false for day types missing from ``hours``."""
    predicates = dict.fromkeys(("weekday", "saturday", "off"), "false")
    for day_type, (start, end) in hours.items():
        predicates[day_type] = (
            f"{minute_of_day} >= {parse_minute_of_day(start)} AND {minute_of_day} < {parse_minute_of_day(end)}"
        )
    return case_by_day_type_sql(**predicates, weekday_no=weekday_no)


def within_hours(hours: Mapping[str, tuple[str, str]] = OPERATING_HOURS) -> Column:
    """Apply :func:`within_hours_sql` to the existing ``weekday_no`` and ``minute_of_day`` columns."""
    return expr(within_hours_sql("weekday_no", "minute_of_day", hours))
