"""Helpers that render constants and small lookup tables as Spark SQL.

Rules truncate their products, and in floating point 0.29 * 100 would truncate to 28. A *factor* is therefore stored as
a fixed-point integer in thousandths. This is as exact as Spark's decimals but only needs long arithmetic.
"""

from collections.abc import Iterable, Sequence

FIXED_POINT_SCALE = 1_000

# Rows of (start time, end time, factor). Both bounds are inclusive.
TimeRangeFactors = Sequence[tuple[str, str, float | str]]


def factor(value: float | str) -> str:
    """Build SQL for a number or named column in fixed-point thousandths."""
    return (
        f"bigint(rint({value} * {FIXED_POINT_SCALE}D))"
        if isinstance(value, str)
        else f"{round(value * FIXED_POINT_SCALE)}L"
    )


def conditional_factor_sql(
    condition: str, value: float | str, default: float = 1
) -> str:
    """Build SQL for a factor that is ``value`` if the condition is true and ``default`` if it is false or null."""
    return f"if({condition}, {factor(value)}, {factor(default)})"


def truncated_product_sql(count: str | int, *factors: str) -> str:
    """Build SQL that multiplies an integer by the factors and truncates toward zero."""
    return f"(({count}) * ({') * ('.join(factors)}) DIV {FIXED_POINT_SCALE ** len(factors)})"


def factor_product_sql(*factors: str) -> str:
    """Build SQL for the exact product of the factors, rounded to the nearest double."""
    return f"(({') * ('.join(factors)}) / {FIXED_POINT_SCALE ** len(factors)})"


def isin_sql(column: str, values: Iterable[int | str]) -> str:
    """Build an IN predicate for ``column``. Intended only for the library's own constants."""
    return f"{column} IN ({', '.join(map(repr, values))})"


def try_cast_int_sql(value: str) -> str:
    """Build SQL that casts an integer to INT. Overflow yields null rather than a job failure or an incorrect count."""
    return f"try_cast({value} AS INT)"


def parse_minute_of_day(time_str: str) -> int:
    """Parse an HH:mm string into minutes since midnight."""
    hour, minute = time_str.split(":")
    return int(hour) * 60 + int(minute)


def time_between_sql(start: str, end: str) -> str:
    """Build a predicate for ``minute_of_day`` between two HH:mm times, inclusive."""
    if start == end:
        return f"minute_of_day = {parse_minute_of_day(start)}"
    return f"(minute_of_day >= {parse_minute_of_day(start)} AND minute_of_day <= {parse_minute_of_day(end)})"


def factor_by_time_sql(time_ranges: TimeRangeFactors, default: float | str) -> str:
    """Build SQL for the factor of the first time range containing ``minute_of_day``, falling back to ``default``."""
    cases = " ".join(
        f"WHEN {time_between_sql(start, end)} THEN {factor(value)}"
        for start, end, value in time_ranges
    )
    return (
        f"CASE {cases} ELSE {factor(default)} END" if time_ranges else factor(default)
    )


def factor_by_index_sql(position: str, values: Sequence[float]) -> str:
    """Build SQL for the factor ``values[position]``, using the last value for out-of-range positions."""
    cases = " ".join(
        f"WHEN {index} THEN {factor(value)}" for index, value in enumerate(values[:-1])
    )
    return f"CASE {position} {cases} ELSE {factor(values[-1])} END"
