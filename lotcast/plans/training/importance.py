"""Permutation importance: the increase in each model's holdout error when a group of inputs is permuted."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from lotcast.models.horizon_model import HorizonModel, sort_for_cache_locality
from lotcast.models.settings import DEFAULT_FOREST_SETTINGS, ForestSettings
from lotcast.operators.accuracy import error_summary
from lotcast.plans.training.holdout import build_holdout_splits
from lotcast.plans.training.horizons import fit_horizon_models
from lotcast.schemas import AIR_GRADES, AIR_MEASURES, BOOKING_COLUMNS, WEATHER_MEASURES
from lotcast.session import repartition_across_cluster
from lotcast.sources.inputs import read_input

INPUT_GROUPS = {
    "time": ("month_no", "weekday_no", "hour_no", "minute_no"),
    "holiday": ("is_holiday", "holiday_name"),
    "bookings": BOOKING_COLUMNS,
    "weather": WEATHER_MEASURES,
    "air": (*AIR_MEASURES, *AIR_GRADES),
}

ROWS_PER_RING = 1_000

_REPORT_SCHEMA = "forecast_type STRING, input_group STRING, test_rows BIGINT, base_mae DOUBLE, shuffled_mae DOUBLE"


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], seed: int
) -> DataFrame:
    """Add a ``donor`` struct with the ``columns`` of another random row, using each row as a donor exactly once.

    Rows are bucketed and ordered by a hash of site and time, then values are rotated by one row within each bucket.
    This permutes across all sites with a single balanced shuffle and is deterministic under task retries.
    """
    row_hash = xxhash64(lit(seed), "site_id", "ts")
    num_buckets = max(math.ceil(df.count() / ROWS_PER_RING), 1)
    window = Window.partitionBy("_ring").orderBy(row_hash, "site_id", "ts")
    values = struct(*columns)
    bucketed_df = repartition_across_cluster(
        df.withColumn("_ring", pmod(row_hash, lit(num_buckets))), "_ring"
    )
    return bucketed_df.withColumn(
        "donor", coalesce(lead(values).over(window), first(values).over(window))
    ).drop("_ring")


def compute_permutation_importance(
    df: DataFrame,
    model: HorizonModel,
    groups: Mapping[str, Sequence[str]] = INPUT_GROUPS,
    seed: int = 42,
) -> DataFrame:
    """Compute the mean absolute error on ``df`` before and after permuting each ``input_group`` the model uses."""
    input_columns = [*model.layout.columns, "holiday_name"]
    group_by_column = {
        column: group
        for group, columns in groups.items()
        for column in columns
        if column in input_columns
    }
    group_to_permute = explode(lit([None, *dict.fromkeys(group_by_column.values())]))
    permuted_columns = {
        column: when(col("input_group") == group, col(f"donor.{column}")).otherwise(
            col(column)
        )
        for column, group in group_by_column.items()
    }
    # Keep a row's variants adjacent for cache locality: each changes one group, so they visit mostly the same tree nodes.
    variants = sort_for_cache_locality(
        with_permuted_columns(df, list(group_by_column), seed)
    ).withColumn("input_group", group_to_permute)
    errors = error_summary(
        model.predict(variants.withColumns(permuted_columns)), ["input_group"]
    )
    # The baseline and all groups have the same pair_count, so their few summary rows share one window partition.
    base_mae = expr(
        "max(if(input_group IS NULL, mae, NULL)) OVER (PARTITION BY pair_count) AS base_mae"
    )
    report = errors.select(
        "input_group",
        expr("pair_count AS test_rows"),
        base_mae,
        expr("mae AS shuffled_mae"),
    )
    return report.filter("input_group IS NOT NULL")


def model_input_importance(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Measure the permutation importance of each model's time, holiday, booking, weather and air quality inputs.

    Uses the same models and test rows as ``holdout_forecast``. ``mae_increase`` is the rise in mean absolute error when
    a group's columns are permuted jointly across the test rows. A value near 0 means the feed isn't worth maintaining.
    """
    splits = build_holdout_splits(read_input(spark, data_dir, "slot_history"))
    models = fit_horizon_models(
        {horizon: df.filter("is_train") for horizon, df in splits.items()}, settings
    )
    reports = (
        compute_permutation_importance(
            splits[horizon].filter("NOT is_train"), model, seed=settings.seed
        ).select(lit(horizon), "*")
        for horizon, model in models.items()
    )
    report = reduce(DataFrame.union, reports, spark.createDataFrame([], _REPORT_SCHEMA))
    return report.withColumn("mae_increase", expr("shuffled_mae - base_mae"))
