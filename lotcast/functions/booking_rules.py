"""Rules for estimating bookings per slot: standard weights, alternative planning factors and what-if shares."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lotcast.functions.opening_hours import case_by_day_type_sql
from lotcast.functions.sql_text import (
    factor_by_time_sql,
    factor_by_index_sql,
    factor,
    conditional_factor_sql,
    parse_minute_of_day,
    isin_sql,
    factor_product_sql,
    truncated_product_sql,
)
from lotcast.schemas import DEPARTMENT_COLUMNS


class Season(NamedTuple):
    """A seasonal factor and the months it applies to."""

    months: Sequence[int]
    factor: float

    def sql(self) -> str:
        """Build SQL that returns the factor in season and 1 otherwise."""
        return conditional_factor_sql(isin_sql("month_no", self.months), self.factor)


# Standard weights: baseline patients per slot (weight 1) in department order, weights by slot start time, and surge
# factors after 0, 1, 2, 3 and 4+ consecutive days off.
DEPARTMENT_BASE_PATIENTS = dict(
    zip(DEPARTMENT_COLUMNS, (80, 60, 50, 45, 35, 30, 35, 30, 20), strict=True)
)
WEEKDAY_WEIGHTS = (
    ("09:00", "11:00", 0.60),
    ("11:30", "12:00", 0.25),
    ("12:30", "13:00", 0.10),
    ("13:30", "15:00", 0.35),
    ("15:30", "17:00", 0.20),
    ("17:30", "18:30", 0.10),
)
SATURDAY_WEIGHTS = (("09:00", "10:30", 0.5), ("11:00", "12:30", 0.3))
MONDAY_FACTOR = 1.15
FRIDAY_AFTERNOON_START = "13:30"
FRIDAY_AFTERNOON_FACTOR = 0.85
SURGE_FACTORS = (1, 1.2, 1.5, 2, 3)
COLD_AND_FLU_SEASON = Season((3, 4, 5, 9, 10, 11), 1.3)
DEPARTMENT_SEASONS = {
    "bk_pediatric": COLD_AND_FLU_SEASON,
    "bk_ent": COLD_AND_FLU_SEASON,
}

# Planning factors by preceding days off (0 to 4+), weekday (Monday to Saturday), slot start time and season.
PLANNING_SURGE_FACTORS = (1, 1.2, 1.3, 1.4, 1.55)
PLANNING_WEEKDAY_FACTORS = (1.3, 1.2, 1, 1, 1.15, 1.4)
PLANNING_TIME_FACTORS = (
    ("09:00", "09:30", 1.2),
    ("10:00", "11:00", 1.4),
    ("11:30", "12:00", 0.8),
    ("12:30", "13:00", 0.1),
    ("13:30", "15:00", 1.3),
    ("15:30", "17:00", 1),
    ("17:30", "18:30", 0.7),
)
PLANNING_SEASONS = {
    "pediatric_ent_factor": Season((1, 3, 4, 9, 10, 11, 12), 1.3),
    "ortho_factor": Season((1, 2, 12), 1.25),
    "eye_factor": Season((3, 4, 5), 1.2),
    "derma_factor": Season((7, 8), 1.15),
}

# What-if scenarios: share of daily patients per slot and per department (in department order).
SLOT_SHARES = (
    ("09:00", "11:00", 0.1),
    ("13:30", "15:30", 0.06),
    ("16:00", "17:30", 0.025),
)
DEFAULT_SLOT_SHARE = 0.02
DEPARTMENT_SHARES = dict(
    zip(
        DEPARTMENT_COLUMNS,
        (0.25, 0.15, 0.15, 0.12, 0.08, 0.08, 0.08, 0.05, 0.04),
        strict=True,
    )
)

_SURGE_FACTOR_SQL = (
    f"if(is_off = 1, 0, {factor_by_index_sql('previous_streak', SURGE_FACTORS)})"
)


def sum_department_bookings() -> Column:
    """Sum the nine department counts, treating null as 0 and using BIGINT to avoid overflow."""
    return expr(
        " + ".join(f"coalesce(bigint({column}), 0)" for column in DEPARTMENT_COLUMNS)
    )


def compute_surge_factor() -> Column:
    """Return the demand multiplier for a working day after ``previous_streak`` days off, or 0 if ``is_off`` is 1."""
    return expr(factor_product_sql(_SURGE_FACTOR_SQL))


def compute_weight_factors() -> dict[str, Column]:
    """Return the time-of-day, weekday and surge factors of a slot's weight, in fixed-point thousandths."""
    friday_factor_sql = conditional_factor_sql(
        f"weekday_no = 4 AND minute_of_day >= {parse_minute_of_day(FRIDAY_AFTERNOON_START)}",
        FRIDAY_AFTERNOON_FACTOR,
    )
    weekday_factor_sql = (
        f"if(weekday_no = 0, {factor(MONDAY_FACTOR)}, {friday_factor_sql})"
    )
    time_factor_sql = case_by_day_type_sql(
        factor_by_time_sql(WEEKDAY_WEIGHTS, 0),
        factor_by_time_sql(SATURDAY_WEIGHTS, 0),
        off="0",
    )
    return {
        "by_time": expr(time_factor_sql),
        "by_weekday": expr(weekday_factor_sql),
        "by_rush": expr(_SURGE_FACTOR_SQL),
    }


def estimate_bookings(factor_cols: Sequence[str]) -> dict[str, Column]:
    """Compute a slot's ``final_weight`` and bookings per department from the :func:`compute_weight_factors` columns."""
    columns = {"final_weight": expr(factor_product_sql(*factor_cols))}
    for column, base_patients in DEPARTMENT_BASE_PATIENTS.items():
        seasonal_factors = (
            [DEPARTMENT_SEASONS[column].sql()] if column in DEPARTMENT_SEASONS else []
        )
        columns[column] = expr(
            f"int({truncated_product_sql(base_patients, *factor_cols, *seasonal_factors)})"
        )
    return columns


def compute_planning_factors() -> dict[str, Column]:
    """Compute the planning ``general_factor`` for a bookable slot and its variants for seasonal departments."""
    general_factors = (
        factor_by_index_sql("previous_streak", PLANNING_SURGE_FACTORS),
        factor_by_index_sql("weekday_no", PLANNING_WEEKDAY_FACTORS),
        factor_by_time_sql(PLANNING_TIME_FACTORS, 0),
    )
    seasonal_factors = {
        name: expr(factor_product_sql(*general_factors, season.sql()))
        for name, season in PLANNING_SEASONS.items()
    }
    return {
        "general_factor": expr(factor_product_sql(*general_factors)),
        **seasonal_factors,
    }


def allocate_scenario_bookings() -> dict[str, Column]:
    """Allocate daily ``patients`` to a slot. Each count, including the total, is truncated independently."""
    slot_share = factor_by_time_sql(SLOT_SHARES, DEFAULT_SLOT_SHARE)
    return {
        column: expr(
            f"int({truncated_product_sql('patients', slot_share, factor(share))})"
        )
        for column, share in {**DEPARTMENT_SHARES, "bk_total": 1}.items()
    }
