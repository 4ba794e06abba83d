"""Accuracy metrics for stored forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotcast.models.inputs import HORIZON_COLUMNS
from lotcast.operators.accuracy import accuracy_report
from lotcast.operators.joins import join_lookup
from lotcast.operators.quantiles import sketch
from lotcast.session import staged
from lotcast.sources.inputs import read_history, read_input

ERROR_QUANTILES = {"medae": 0.5, "p90_error": 0.9, "p99_error": 0.99}


def _read_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = read_input(spark, data_dir, "stored_forecasts").filter(
        "predicted IS NOT NULL"
    )
    # Forecasts span weeks while actuals span years, so most actuals can be filtered out at the scan.
    min_ts, max_ts = (
        forecasts.agg(agg_func("target_ts")).scalar() for agg_func in (F.min, F.max)
    )
    history = read_history(spark, data_dir, ["parked"]).filter(
        col("ts").between(min_ts, max_ts)
    )
    actuals = history.withColumnRenamed("ts", "target_ts")
    joined_df = join_lookup(forecasts, actuals, ["site_id", "target_ts"], "inner")
    return joined_df.select("site_id", "forecast_type", "parked", "predicted")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all issued forecasts against the gate counts, returning ten accuracy metrics per site and horizon."""
    feature_counts = {
        horizon: len(columns) for horizon, columns in HORIZON_COLUMNS.items()
    }
    evaluation_df = staged(_read_forecasts_with_actuals(spark, data_dir))
    return accuracy_report(
        evaluation_df, ["site_id", "forecast_type"], feature_counts
    ).drop("input_count")


def forecast_error_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and upper percentiles of the absolute error per horizon, to within 0.1% in rank."""
    errors = _read_forecasts_with_actuals(spark, data_dir).selectExpr(
        "forecast_type", "abs(parked - predicted) AS error"
    )
    return sketch(
        errors, ["forecast_type"], "error", ERROR_QUANTILES, accuracy=10_000
    ).selectExpr(
        "forecast_type",
        "value_count AS pair_count",
        *ERROR_QUANTILES,
        "max_value AS max_error",
    )
