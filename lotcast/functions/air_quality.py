"""Error codes and grades for particulate matter readings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lotcast.functions.sql_text import isin_sql

# Sentinel values that a sensor reports instead of a reading.
ERROR_CODES = (-999, -99, -1)

# Upper bounds in µg/m³ for grades 0 (good), 1 (moderate) and 2 (bad). Higher values are grade 3 (very bad).
GRADE_BOUNDS = {"pm10": (30, 80, 150), "pm25": (15, 35, 75)}
GRADES = range(4)


def is_error_code(value: str, codes: Sequence[int] = ERROR_CODES) -> Column:
    """Check whether a value is an error code. Returns null for null input."""
    return expr(isin_sql(value, codes))


def nullify_error_codes(value: str, codes: Sequence[int] = ERROR_CODES) -> Column:
    """Replace error codes with null."""
    return expr(f"if({isin_sql(value, codes)}, NULL, {value})")


def grade(value: str, bounds: Sequence[float]) -> Column:
    """Bucket a value by the number of bounds it exceeds. Returns null for null input."""
    return expr(" + ".join(f"int({value} > {bound})" for bound in bounds))
