"""Study period definitions. The *gap* between them covers the years when hospital traffic was highly abnormal."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr


class Period(NamedTuple):
    """An inclusive date range. ``None`` means unbounded on that side."""

    first_day: date | None
    last_day: date | None

    def covers(self, ts: str) -> str:
        """Build a predicate for timestamps in this period, using plain comparisons to allow Parquet pushdown."""
        predicates = [f"{ts} IS NOT NULL"]
        if self.first_day:
            predicates.append(f"{ts} >= TIMESTAMP_NTZ '{self.first_day}'")
        if self.last_day:
            predicates.append(
                f"{ts} < TIMESTAMP_NTZ '{self.last_day + timedelta(days=1)}'"
            )
        return f"({' AND '.join(predicates)})"


STUDY_PERIODS = (
    Period(date(2015, 1, 1), date(2019, 12, 31)),
    Period(date(2023, 6, 1), date(2025, 10, 31)),
)
PERIODS_EXCLUDING_GAP = (
    Period(None, STUDY_PERIODS[0].last_day),
    Period(STUDY_PERIODS[1].first_day, None),
)
ALL_TIME = (Period(None, None),)


def in_periods(ts: str = "ts", periods: Sequence[Period] = STUDY_PERIODS) -> Column:
    """Check whether a timestamp falls in any of the periods. Returns false for null input."""
    return expr(" OR ".join(period.covers(ts) for period in periods))


def get_period_number(
    ts: str = "ts", periods: Sequence[Period] = STUDY_PERIODS
) -> Column:
    """Return a timestamp's 1-based period number, or 0 if it is null or outside all periods."""
    cases = " ".join(
        f"WHEN {period.covers(ts)} THEN {number}"
        for number, period in enumerate(periods, 1)
    )
    return expr(f"CASE {cases} ELSE 0 END")


def generate_study_days(first_day: str, last_day: str) -> Column:
    """Generate a sorted array of the dates from ``first_day`` to ``last_day`` that fall in a study period."""
    date_ranges = [
        (
            f"greatest({first_day}, DATE '{period.first_day}')",
            f"least({last_day}, DATE '{period.last_day}')",
        )
        for period in STUDY_PERIODS
    ]
    return expr(
        f"concat({', '.join(f'if({start} <= {end}, sequence({start}, {end}), array())' for start, end in date_ranges)})"
    )


def generate_study_months() -> Column:
    """Generate an array with the first day of each month in the study periods."""
    month_sequences = [
        f"sequence(DATE '{period.first_day.replace(day=1)}', DATE '{period.last_day}', INTERVAL 1 MONTH)"
        for period in STUDY_PERIODS
    ]
    return expr(f"concat({', '.join(month_sequences)})")
