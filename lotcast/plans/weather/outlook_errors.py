"""Measure the error of the weather outlooks used for scoring against the readings used for training."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, sequence, struct

from lotcast.functions.sql_text import isin_sql
from lotcast.operators.columns import unpivot_measures
from lotcast.plans.serving.outlook import with_mid_temperature
from lotcast.plans.weather.series import (
    PRECIPITATION,
    apply_weather_corrections,
    daily_weather,
)
from lotcast.schemas import HORIZONS, WEATHER_MEASURES
from lotcast.session import get_parallelism
from lotcast.sources.inputs import read_input

# Number of outlooks that one task can deduplicate without spilling.
OUTLOOKS_PER_TASK = 500_000

_STATION_DAY_KEY = ["station_id", "is_daily", "day_no"]


def _to_epoch_day(ts: str) -> Column:
    return expr(f"unix_date(to_date({ts}))")


def compute_outlook_errors(
    outlooks: DataFrame, hourly: DataFrame, daily: DataFrame
) -> DataFrame:
    """Join each outlook to the observations it covers and replace each measure with its error (outlook - observed).

    The outlooks are shuffled once by station and day, and each spans only a few days. Deduplication and the join both
    reuse that partitioning.
    """
    daily_observations = daily.selectExpr(
        "station_id",
        "CAST(slot_date AS TIMESTAMP_NTZ) AS ts",
        "mean_temp_c AS temp_c",
        *PRECIPITATION,
        "true is_daily",
    )
    observations = hourly.withColumn("is_daily", lit(False)).unionByName(
        daily_observations, allowMissingColumns=True
    )
    keyed_observations = observations.withColumn("day_no", _to_epoch_day("ts")).select(
        *_STATION_DAY_KEY, "ts", struct(*WEATHER_MEASURES).alias("observed")
    )
    num_partitions = max(
        get_parallelism(outlooks.sparkSession),
        math.ceil(outlooks.count() / OUTLOOKS_PER_TASK),
    )
    covered_days = sequence(
        _to_epoch_day("target_from"),
        _to_epoch_day("target_until - INTERVAL 1 MICROSECOND"),
    )
    keyed_outlooks = (
        with_mid_temperature(
            outlooks.filter(
                f"{isin_sql('forecast_type', HORIZONS)} AND target_from < target_until"
            )
        )
        .withColumn("is_daily", expr("forecast_type = 'mid'"))
        .withColumn("day_no", explode(covered_days))
        .repartition(num_partitions, *_STATION_DAY_KEY)
        .distinct()
    )
    joined_df = keyed_outlooks.join(
        keyed_observations.repartition(num_partitions, *_STATION_DAY_KEY),
        _STATION_DAY_KEY,
    )
    error_columns = {
        measure: expr(f"double({measure}) - observed.{measure}")
        for measure in WEATHER_MEASURES
    }
    return joined_df.filter("target_from <= ts AND ts < target_until").withColumns(
        error_columns
    )


def weather_outlook_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias, MAE and RMSE of the weather outlooks per station, horizon, lead time in days and measure.

    Mid range outlooks are compared with the daily mean temperature and total rain and snow, and the others with
    every hour they cover. Superseded outlooks are included because each was once the best available forecast.
    """
    hourly = apply_weather_corrections(read_input(spark, data_dir, "weather_readings"))
    errors = compute_outlook_errors(
        read_input(spark, data_dir, "weather_outlooks"),
        hourly,
        daily_weather(spark, data_dir),
    )
    errors_with_lead = errors.withColumn(
        "lead_days", expr("int((target_from - issued_at) DIV INTERVAL '1' DAY)")
    )
    keys = ["station_id", "forecast_type", "lead_days"]
    return (
        unpivot_measures(errors_with_lead, keys, WEATHER_MEASURES)
        .filter("measured IS NOT NULL")
        .groupBy(*keys, "measure_name")
        .agg(
            expr("count(*) AS pair_count"),
            expr("avg(measured) AS bias"),
            expr("avg(abs(measured)) AS mae"),
            expr("sqrt(avg(measured * measured)) AS rmse"),
        )
    )
