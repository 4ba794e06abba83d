"""Chart data for site staff: half-hourly forecasts for the next few days, and daily forecasts after that."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from lotcast.functions.clock import extract_time_fields
from lotcast.functions.forecasts import (
    truncate_prediction,
    is_busy,
    is_full,
    average_predictions,
)
from lotcast.functions.opening_hours import (
    DAY_CHART_HOURS,
    classify_day_type,
    within_hours,
)
from lotcast.functions.sql_text import isin_sql
from lotcast.operators.latest import get_latest_records
from lotcast.plans.calendar.holidays import read_holidays, with_holidays
from lotcast.plans.reports import with_oversized_report
from lotcast.sources.inputs import read_input


def get_latest_forecasts(forecasts: DataFrame, horizons: Sequence[str]) -> DataFrame:
    """Return the latest forecast per site and slot across ``horizons``, ignoring failed (null) predictions."""
    valid_df = forecasts.filter(
        f"{isin_sql('forecast_type', horizons)} AND predicted IS NOT NULL"
    )
    return get_latest_records(
        valid_df, ["site_id", "target_ts"], ["issued_at", "forecast_id"]
    )


def forecast_slot_chart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest very short or short range forecast per site and slot, flagging when the car park is full.

    ``predicted_cars`` is null only if the prediction overflows BIGINT. If ``out_dir`` is given, writes the result and
    a separate report of the overflowing rows.
    """
    chart_df = (
        get_latest_forecasts(
            read_input(spark, data_dir, "stored_forecasts"), ["vshort", "short"]
        )
        .withColumns(
            {
                "predicted_cars": truncate_prediction("predicted"),
                "is_full": is_full("predicted"),
            }
        )
        .select(
            "site_id",
            "target_ts",
            "forecast_id",
            "forecast_type",
            "issued_at",
            "predicted_cars",
            "is_full",
        )
    )
    return with_oversized_report(
        chart_df, ["predicted_cars"], out_dir, "forecast_slot_chart"
    )


def forecast_day_chart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the latest mid range forecasts per site and day, flagging busy days.

    The mean covers bookable hours, or all 24 hours on non-working days. A mean that overflows INT is null but still
    sets the flag. If ``out_dir`` is given, writes the result and a separate report of the overflowing rows.
    """
    slots = get_latest_forecasts(
        read_input(spark, data_dir, "stored_forecasts"), ["mid"]
    )
    chart_df = (
        with_holidays(
            slots.withColumns(extract_time_fields("target_ts")),
            read_holidays(spark, data_dir),
        )
        .filter(within_hours(DAY_CHART_HOURS))
        .groupBy("site_id", "slot_date", classify_day_type().alias("day_kind"))
        .agg(
            count("*").alias("slot_count"),
            average_predictions("predicted").alias("mean_cars"),
            avg("predicted").alias("mean"),
        )
        .withColumn("is_busy", is_busy("coalesce(mean_cars, mean)"))
        .drop("mean")
    )
    return with_oversized_report(chart_df, ["mean_cars"], out_dir, "forecast_day_chart")
