"""Low-cardinality partition columns, each derived from a single source column."""

from typing import NamedTuple

NUM_KEY_BUCKETS = 8

# Dates are clamped to this range, which bounds the number of partition directories regardless of the input.
FIRST_DATE, LAST_DATE = "2000-01-01", "2099-12-31"


class PartitionColumn(NamedTuple):
    """A partition column ``name``, derived by applying the SQL ``formula`` to the non-null ``source`` column.

    Partition values must be numbers, dates or simple strings.
    """

    name: str
    source: str
    formula: str = "{}"

    def of(self, value: str) -> str:
        """Return the SQL expression that maps a source value to its partition value."""
        return self.formula.format(value)


def partition_by_value(column: str) -> PartitionColumn:
    """Partition by an existing column, without a transform."""
    return PartitionColumn(column, column)


def by_year(ts: str) -> PartitionColumn:
    """Partition by ``year_no``, the calendar year."""
    return PartitionColumn("year_no", ts, "year({})")


def by_month(ts: str) -> PartitionColumn:
    """Partition by ``month_start``, the date of the first day of the month."""
    return PartitionColumn("month_start", ts, "trunc(to_date({}), 'month')")


def by_week(ts: str) -> PartitionColumn:
    """Partition by ``week_start``, the Monday of the week."""
    return PartitionColumn(
        "week_start", ts, f"trunc({partition_by_day(ts).formula}, 'week')"
    )


def partition_by_day(ts: str) -> PartitionColumn:
    """Partition by ``day_start``, the date clamped between ``FIRST_DATE`` and ``LAST_DATE``."""
    return PartitionColumn(
        "day_start",
        ts,
        f"least(greatest(to_date({{}}), DATE '{FIRST_DATE}'), DATE '{LAST_DATE}')",
    )


def partition_by_bucket(key: str) -> PartitionColumn:
    """Partition by the hash bucket ``<key>_bucket``, so that updating one site doesn't rewrite most other sites."""
    return PartitionColumn(f"{key}_bucket", key, f"pmod(hash({{}}), {NUM_KEY_BUCKETS})")
