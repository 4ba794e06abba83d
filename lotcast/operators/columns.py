"""Helpers for adding columns and reshaping DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct

from lotcast.functions.clock import SLOT_MINUTES, SLOTS_PER_DAY


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns, such as parsed text, so that each is evaluated once per row.

    The optimizer inlines a projected column's expression into every filter on it, but does not inline generator output.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def fill_nulls(df: DataFrame, defaults: Mapping[str, int]) -> DataFrame:
    """Replace nulls with per-column defaults. Omits the NaN check in ``fillna`` to keep the generated code small."""
    return df.withColumns(
        {
            column: F.expr(f"coalesce({column}, {value})")
            for column, value in defaults.items()
        }
    )


def unpivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot measure columns into rows of ``keys``, ``measure_name`` and ``measured`` (double), keeping nulls."""
    stack_args = ", ".join(f"'{measure}', double({measure})" for measure in measures)
    return df.selectExpr(
        *keys, f"stack({len(measures)}, {stack_args}) AS (measure_name, measured)"
    )


def explode_days_to_slots(days: DataFrame) -> DataFrame:
    """Explode each day into one row per slot, adding ``slot_no``, ``minute_of_day``, ``hour_no`` and ``minute_no``."""
    minute_of_day = f"slot_no * {SLOT_MINUTES}"
    return days.selectExpr(
        "*", f"explode(sequence(0, {SLOTS_PER_DAY - 1})) AS slot_no"
    ).selectExpr(
        "*",
        f"{minute_of_day} AS minute_of_day",
        f"int({minute_of_day} DIV 60) AS hour_no",
        f"{minute_of_day} % 60 AS minute_no",
    )
