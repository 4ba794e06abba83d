"""Compute expected bookings from a rules table of site-specific opening hours and factors.

Each ``booking_rules`` row sets one ``kind`` of ``factor`` for a site: ``time``, ``weekday``, ``rush`` or ``season``. It
applies when all its ranges match: weekday (Monday is 0), month, slot start (HH:mm) and consecutive preceding days off.
Ranges are inclusive, a null bound is unbounded, and a range that ends before it starts wraps around, e.g. December to
February. A season rule may target one ``department`` column. The matching rule with the highest ``rule_no`` overrides
the default factor, with ties broken by the highest factor. Days off never have bookings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, struct, when

from lotcast.errors import LotcastError
from lotcast.functions.booking_rules import (
    DEPARTMENT_BASE_PATIENTS,
    DEPARTMENT_SEASONS,
    sum_department_bookings,
    compute_weight_factors,
)
from lotcast.functions.sql_text import FIXED_POINT_SCALE, factor, isin_sql
from lotcast.operators.columns import explode_days_to_slots
from lotcast.operators.joins import join_lookup
from lotcast.plans.calendar.holidays import read_holidays
from lotcast.plans.calendar.site_calendar import day_slots, site_days, with_off_streaks
from lotcast.schemas import DEPARTMENT_COLUMNS
from lotcast.session import generate_run_dir
from lotcast.sources.inputs import read_input, read_optional_input
from lotcast.sources.table import Table

WEIGHT_KINDS = ("time", "weekday", "rush")

# Four factors of this type and a patient count can be multiplied without precision loss.
FACTOR_TYPE = "DECIMAL(8, 6)"

# Days with the same key match the same rules. A site has a few hundred day types, regardless of the study's length.
_DAY_TYPE_KEY = ("site_id", "weekday_no", "month_no", "previous_streak")

_TIME_PATTERN = r"r'^([01][0-9]|2[0-3]):[0-5][0-9]\z'"
_VALIDATION_CHECKS = {
    "lacks its site or its number": "site_id IS NULL OR rule_no IS NULL",
    "is of no known kind": f"({isin_sql('kind', (*WEIGHT_KINDS, 'season'))}) IS NOT TRUE",
    "needs a factor from 0 to below 100, of at most six decimals": (
        f"(factor >= 0 AND double(try_cast(factor AS {FACTOR_TYPE})) = factor) IS NOT TRUE"
    ),
    "can't have that department": (
        f"department IS NOT NULL AND (kind != 'season' OR NOT {isin_sql('department', DEPARTMENT_COLUMNS)})"
    ),
    "has a time that isn't HH:mm": f"first_time NOT RLIKE {_TIME_PATTERN} OR last_time NOT RLIKE {_TIME_PATTERN}",
    "has no such weekday": "least(first_weekday, last_weekday) < 0 OR greatest(first_weekday, last_weekday) > 6",
    "has no such month": "least(first_month, last_month) < 1 OR greatest(first_month, last_month) > 12",
    "has its days off in the wrong order": "first_days_off > last_days_off",
}


def validate_rules(rules: DataFrame) -> None:
    """Raise ``LotcastError`` on an invalid rule, since skipping it would produce a plan with the wrong hours."""
    error_message = coalesce(
        *(
            when(expr(condition), message)
            for message, condition in _VALIDATION_CHECKS.items()
        )
    )
    if (
        invalid_rule := rules.withColumn("fault", error_message)
        .filter("fault IS NOT NULL")
        .first()
    ):
        raise LotcastError(
            f"Booking rule {invalid_rule.rule_no} of site {invalid_rule.site_id} {invalid_rule.fault}."
        )


def _in_range_sql(value: str, name: str) -> str:
    lower_check = f"({value} >= first_{name}) IS NOT FALSE"
    upper_check = f"({value} <= last_{name}) IS NOT FALSE"
    return f"if(first_{name} > last_{name}, {lower_check} OR {upper_check}, {lower_check} AND {upper_check})"


def resolve_site_factors(days: DataFrame, rules: DataFrame) -> DataFrame:
    """Build ``own`` for each day type with rules: a map from slot number to factor overrides by kind and department.

    The range join uses the site as its join key and the ranges as extra predicates, and runs on day types instead of
    slots. Precedence is resolved by aggregation, so a map has at most 48 entries however many rules overlap.
    """
    range_columns = {
        "weekday": "weekday_no",
        "month": "month_no",
        "days_off": "previous_streak",
    }
    joined = join_lookup(
        rules,
        days.filter("is_off = 0").select(*_DAY_TYPE_KEY).distinct(),
        ["site_id"],
        "inner",
    )
    day_matches = joined.filter(
        " AND ".join(
            _in_range_sql(value, name) for name, value in range_columns.items()
        )
    )
    slot_matches = explode_days_to_slots(day_matches).filter(
        _in_range_sql("format_string('%02d:%02d', hour_no, minute_no)", "time")
    )

    conditions = {kind: f"kind = '{kind}'" for kind in WEIGHT_KINDS}
    conditions |= {
        column: f"kind = 'season' AND (department = '{column}') IS NOT FALSE"
        for column in DEPARTMENT_COLUMNS
    }
    candidate = f"struct(rule_no, CAST(factor AS {FACTOR_TYPE}) AS factor)"
    overrides = (
        expr(f"max(if({condition}, {candidate}, NULL)).factor AS {name}")
        for name, condition in conditions.items()
    )
    slot_factors = slot_matches.groupBy(*_DAY_TYPE_KEY, "slot_no").agg(
        struct(*overrides).alias("factors")
    )
    return slot_factors.groupBy(*_DAY_TYPE_KEY).agg(
        expr("map_from_entries(collect_list(struct(slot_no, factors))) AS own")
    )


def build_planned_slots(
    sites: DataFrame, holidays: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute the weight and department bookings per site and slot. Bookings are multiplied exactly, then truncated.

    Rules are joined before days are exploded into slots, so the slots are never shuffled.
    """
    validate_rules(rules)
    days = with_off_streaks(site_days(sites, holidays))
    days_with_overrides = days.join(
        resolve_site_factors(days, rules), list(_DAY_TYPE_KEY), "left"
    )
    slots = day_slots(days_with_overrides).withColumns(
        {**compute_weight_factors(), "own": expr("if(is_off = 0, own[slot_no], NULL)")}
    )

    def effective_factor_sql(name: str, default: str) -> str:
        return f"coalesce(own.{name}, CAST({default} / {FIXED_POINT_SCALE}BD AS {FACTOR_TYPE}))"

    def booking_count_sql(column: str) -> str:
        season = effective_factor_sql(
            column,
            (
                DEPARTMENT_SEASONS[column].sql()
                if column in DEPARTMENT_SEASONS
                else factor(1)
            ),
        )
        return f"if(weight = 0, 0, int({DEPARTMENT_BASE_PATIENTS[column]}BD * weight * {season})) AS {column}"

    weighted = slots.withColumn(
        "weight",
        expr(
            " * ".join(
                effective_factor_sql(kind, f"by_{kind}") for kind in WEIGHT_KINDS
            )
        ),
    )
    planned = weighted.selectExpr(
        "site_id",
        "ts",
        "slot_date",
        "is_holiday",
        "double(weight) AS final_weight",
        *map(booking_count_sql, DEPARTMENT_COLUMNS),
    )
    return planned.withColumn("bk_total", sum_department_bookings().cast("int"))


def publish_planned_bookings(
    rules: DataFrame, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run :func:`build_planned_slots` with ``rules`` for the sites in ``data_dir`` and write ``planned_bookings``."""
    spark = rules.sparkSession
    slots = build_planned_slots(
        read_input(spark, data_dir, "sites"), read_holidays(spark, data_dir), rules
    )
    return Table(spark, f"{out_dir or generate_run_dir(spark)}/planned_bookings").write(
        slots
    )


def site_rule_bookings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan bookings per site and slot using the site-specific opening hours and factors in ``booking_rules``.

    If a site has no rules or the table is missing, the result matches ``expected_bookings``. Writes
    ``planned_bookings``.
    """
    return publish_planned_bookings(
        read_optional_input(spark, data_dir, "booking_rules"), data_dir, out_dir
    )
