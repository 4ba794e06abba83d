"""Data quality checks on the raw weather readings, before gap filling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, month, to_date

from lotcast.functions.clock import (
    HOUR_MICROS,
    to_epoch_micros,
    ceil_step_sql,
    floor_step_sql,
)
from lotcast.functions.periods import in_periods, get_period_number
from lotcast.operators.columns import unpivot_measures
from lotcast.operators.joins import join_lookup
from lotcast.operators.latest import with_is_current
from lotcast.operators.quantiles import QUARTILES, describe, sketch, value_counts
from lotcast.schemas import WEATHER_MEASURES
from lotcast.session import staged
from lotcast.sources.inputs import read_input

# Thresholds for values that are physically implausible in this climate.
RANGE_CHECKS = (
    ("temp_c", ">= 45", "too_high"),
    ("temp_c", "<= -30", "too_low"),
    ("humidity", "> 100", "too_high"),
    ("humidity", "< 0", "too_low"),
    ("wind_speed", "> 50", "too_high"),
)


def _read_study_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_readings").filter(in_periods())


def weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw weather readings per station and measure, reporting nulls and exact statistics."""
    keys = ["station_id", "measure_name"]
    values = unpivot_measures(
        _read_study_readings(spark, data_dir), ["station_id"], WEATHER_MEASURES
    )
    return describe(value_counts(values, keys, "measured"), keys, QUARTILES)


def weather_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each measure's quartiles per month of the year across all stations, with at most 1% rank error."""
    readings = _read_study_readings(spark, data_dir).withColumn("month_no", month("ts"))
    values = unpivot_measures(readings, ["month_no"], WEATHER_MEASURES)
    return sketch(
        values, ["month_no", "measure_name"], "measured", QUARTILES, accuracy=1_000
    )


def weather_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List physically implausible weather values for review; ``is_current`` is false if superseded by a correction."""
    readings = _read_study_readings(spark, data_dir)
    keys = ["station_id", "ts"]
    # Staging gives Spark the outliers' actual size, so it can join on their keys without shuffling all readings.
    outliers = staged(
        readings.filter(
            " OR ".join(
                f"{measure} {condition}" for measure, condition, _ in RANGE_CHECKS
            )
        ).distinct()
    )
    matching_readings = join_lookup(
        readings, outliers.select(*keys).distinct(), keys, "left_semi"
    )
    checks_sql = ", ".join(
        f"'{m}', double({m}), if({m} {condition}, '{problem}', NULL)"
        for m, condition, problem in RANGE_CHECKS
    )
    return (
        with_is_current(outliers, matching_readings, keys, "reading_id")
        .selectExpr(
            "*",
            f"stack({len(RANGE_CHECKS)}, {checks_sql}) AS (measure_name, measured, problem)",
        )
        .filter("problem IS NOT NULL")
        .select(
            "reading_id",
            "measure_name",
            "station_id",
            "ts",
            "measured",
            "problem",
            "is_current",
        )
    )


def weather_period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly completeness and the number of hours with conflicting readings per station and study period.

    Period 0 holds the rows outside the study periods and those with a null timestamp.
    """
    conflict_sql = " OR ".join(
        f"min({m}) != max({m}) OR count({m}) NOT IN (0, count(*))"
        for m in WEATHER_MEASURES
    )
    timestamp_stats = (
        read_input(spark, data_dir, "weather_readings")
        .groupBy("station_id", "ts")
        .agg(count("*").alias("deliveries"), expr(conflict_sql).alias("in_conflict"))
        .withColumns(
            {"period_no": get_period_number(), "micros": to_epoch_micros("ts")}
        )
    )
    first_hour = ceil_step_sql("min(micros)", HOUR_MICROS)
    last_hour = floor_step_sql("max(micros)", HOUR_MICROS)
    missing_hours = (
        f"{last_hour} - {first_hour} + 1 - count_if(micros % {HOUR_MICROS} = 0)"
    )
    return timestamp_stats.groupBy("station_id", "period_no").agg(
        F.sum("deliveries").alias("row_count"),
        count("ts").alias("time_count"),
        count_distinct(to_date("ts")).alias("day_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        expr("count_if(in_conflict AND ts IS NOT NULL) AS conflict_count"),
        expr(f"if(period_no > 0, {missing_hours}, NULL) AS missing_hours"),
    )
