"""Timestamp parsing and half-hour slot arithmetic.

Timestamps are timezone-naive and the session time zone is never used, so daylight saving time cannot shift a slot.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

SLOT_MINUTES = 30
SLOTS_PER_DAY = 48
SECOND_MICROS = 1_000_000
SLOT_MICROS = SLOT_MINUTES * 60 * SECOND_MICROS
HOUR_MICROS = 3_600 * SECOND_MICROS

# Accepted formats: yyyyMMddHH (optionally with the ".0" suffix that spreadsheets add) and yyyy-MM-dd HH:mm.
_HOUR_CODE_PATTERN = r"^[0-9]{10}(\.0)?\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}"


def to_timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a SQL TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{timestamp}'"


def _micros_of_day_sql(ts: str) -> str:
    return f"bigint(({ts} - CAST(to_date({ts}) AS TIMESTAMP_NTZ)) * {SECOND_MICROS})"


def to_epoch_micros(ts: str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00, without time zone conversion."""
    return expr(
        f"unix_date(to_date({ts})) * {24 * HOUR_MICROS} + {_micros_of_day_sql(ts)}"
    )


def floor_step_sql(micros: str, step_micros: int) -> str:
    """Build SQL for the index of the last grid point at or before a :func:`to_epoch_micros` value."""
    return f"(({micros} - pmod({micros}, {step_micros})) DIV {step_micros})"


def ceil_step_sql(micros: str, step_micros: int) -> str:
    """Build SQL for the index of the first grid point at or after a :func:`to_epoch_micros` value."""
    return floor_step_sql(f"({micros} + {step_micros - 1})", step_micros)


def add_slots(start: str, slot_count: str | int) -> Column:
    """Add ``slot_count`` half-hour slots to a timestamp or date. Dates start at midnight."""
    return expr(
        f"CAST({start} AS TIMESTAMP_NTZ) + INTERVAL '{SLOT_MINUTES}' MINUTE * ({slot_count})"
    )


def is_slot_start(ts: str) -> Column:
    """Check whether a timestamp falls exactly on a slot boundary (:00 or :30)."""
    return expr(f"{_micros_of_day_sql(ts)} % {SLOT_MICROS} = 0")


def extract_date_fields(date: str) -> dict[str, Column]:
    """Extract ``month_no`` and ``weekday_no`` (Monday = 0, Sunday = 6) from a date."""
    return {"month_no": expr(f"month({date})"), "weekday_no": expr(f"weekday({date})")}


def time_field_sql(ts: str = "ts") -> dict[str, str]:
    """Build SQL for each calendar column used by the rules."""
    return {
        "slot_date": f"to_date({ts})",
        "month_no": f"month({ts})",
        "weekday_no": f"weekday({ts})",
        "hour_no": f"hour({ts})",
        "minute_no": f"minute({ts})",
        "minute_of_day": f"{_micros_of_day_sql(ts)} / {60 * SECOND_MICROS}",
    }


def extract_time_fields(ts: str = "ts") -> dict[str, Column]:
    """Return the calendar columns used by the rules, as a mapping for ``withColumns``."""
    return {name: expr(sql) for name, sql in time_field_sql(ts).items()}


def _date_prefix_sql(digits: str) -> str:
    year = f"nullif(left({digits}, 4), '0000')"
    month = f"substr({digits}, 5, 2)"
    day = f"substr({digits}, 7, 2)"
    return f"try_cast(concat({year}, '-', {month}, '-', {day}) AS DATE)"


def parse_compact_date(text: str) -> Column:
    """Parse a yyyyMMdd date, returning null if it is invalid."""
    return expr(rf"if({text} RLIKE r'^[0-9]{{8}}\z', {_date_prefix_sql(text)}, NULL)")


def parse_hour_code(code: str) -> Column:
    """Parse a yyyyMMddHH code, returning null if it is invalid. Hours run from 01 to 24 (the following midnight)."""
    hour_offset = f"INTERVAL '1' HOUR * try_cast(substr({code}, 9, 2) AS INT)"
    return expr(
        f"if({code} RLIKE r'{_HOUR_CODE_PATTERN}', CAST({_date_prefix_sql(code)} AS TIMESTAMP_NTZ) + {hour_offset}, NULL)"
    )


def hour_code_between_sql(code: str, start_ts: str, end_ts: str) -> str:
    """Build a string comparison predicate that matches all hour codes in a time range, plus some just outside it.

    Unlike filtering on the parsed timestamp, this allows predicate pushdown. The range is padded because the two-digit
    hour field can add up to 99 hours to a code's date.
    """

    def compact_date_sql(ts: str) -> str:
        return f"replace(string(least(to_date({ts}), DATE '9999-12-31')), '-', '')"

    return f"{code} >= {compact_date_sql(f'{start_ts} - INTERVAL 99 HOURS')} AND {code} <= concat({compact_date_sql(end_ts)}, '99.0')"


def get_hour_code_status(code: str) -> Column:
    """Return ``ok``, or the reason :func:`parse_hour_code` returns null: ``missing``, ``bad_format`` or ``bad_date``."""
    return expr(f"""CASE WHEN coalesce({code}, '') = '' THEN 'missing'
                 WHEN {code} NOT RLIKE r'{_HOUR_CODE_PATTERN}' THEN 'bad_format'
                 WHEN {_date_prefix_sql(code)} IS NULL THEN 'bad_date'
                 ELSE 'ok' END""")


def parse_timestamp(text: str, allow_seconds: bool = False) -> Column:
    """Strictly parse yyyy-MM-dd HH:mm, with optional ``:ss`` if ``allow_seconds``. Returns null for anything else."""
    pattern = _TIMESTAMP_PATTERN + (r"(:[0-9]{2})?\z" if allow_seconds else r"\z")
    return expr(
        f"if({text} RLIKE r'{pattern}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"
    )
