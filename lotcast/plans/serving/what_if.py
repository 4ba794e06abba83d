"""Forecasts for planners' what-if scenarios, each defined by a day of the week, weather and booked patient count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotcast.functions.booking_rules import allocate_scenario_bookings
from lotcast.functions.forecasts import is_busy, is_full, average_predictions
from lotcast.functions.opening_hours import within_hours
from lotcast.functions.sql_text import time_between_sql
from lotcast.models.horizon_model import HorizonModel
from lotcast.operators.columns import explode_days_to_slots
from lotcast.plans.training.horizons import load_or_train_models
from lotcast.schemas import AIR_MEASURES, BOOKING_COLUMNS
from lotcast.session import repartition_across_cluster
from lotcast.sources.inputs import read_input

DAYTIME = ("08:00", "18:30")


def _explode_scenario_slots(scenarios: DataFrame) -> DataFrame:
    return explode_days_to_slots(repartition_across_cluster(scenarios, "scenario_id"))


def build_operating_grid(scenarios: DataFrame) -> DataFrame:
    """Explode each scenario into its operating slots and allocate its patients across slots and departments."""
    return (
        _explode_scenario_slots(scenarios)
        .filter(within_hours())
        .withColumns(allocate_scenario_bookings())
    )


def forecast_slots(scenarios: DataFrame, model: HorizonModel) -> DataFrame:
    """Score each scenario's daytime slots with the total as the only booking feature. Missing inputs default to 0."""
    filled_df = scenarios.fillna(0, ["wind_speed", "humidity", *AIR_MEASURES])
    slots = _explode_scenario_slots(filled_df).filter(time_between_sql(*DAYTIME))
    return (
        model.predict(
            slots.withColumn("bk_total", allocate_scenario_bookings()["bk_total"])
        )
        .selectExpr(
            "scenario_id",
            "hour_no",
            "minute_no",
            "bk_total",
            "int(predicted) AS predicted_cars",
        )
        .withColumn("is_full", is_full("predicted_cars"))
    )


def forecast_days(scenarios: DataFrame, model: HorizonModel) -> DataFrame:
    """Score the slots from :func:`build_operating_grid` and return the daily mean for each scenario."""
    return (
        model.predict(build_operating_grid(scenarios))
        .groupBy("scenario_id", expr("rainfall_mm > 0").alias("is_rainy"))
        .agg(
            expr("int(count(*)) AS slot_count"),
            average_predictions("predicted").alias("mean_cars"),
        )
        .select(
            "scenario_id",
            "slot_count",
            "mean_cars",
            is_busy("mean_cars").alias("is_busy"),
            "is_rainy",
        )
    )


def what_if_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each scenario's patients across its half-hour operating slots and the nine departments."""
    grid = build_operating_grid(read_input(spark, data_dir, "what_if_scenarios"))
    return grid.select("scenario_id", "hour_no", "minute_no", *BOOKING_COLUMNS)


def what_if_slot_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast each scenario's slots from 08:00 to 18:30 with the very short range model, and flag full slots."""
    scenarios = read_input(spark, data_dir, "what_if_scenarios")
    return forecast_slots(
        scenarios,
        load_or_train_models(spark, data_dir, model_dir, ["vshort"])["vshort"],
    )


def what_if_day_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast each scenario's mean occupancy during operating hours with the mid range model, and flag busy days."""
    scenarios = read_input(spark, data_dir, "what_if_scenarios")
    return forecast_days(
        scenarios, load_or_train_models(spark, data_dir, model_dir, ["mid"])["mid"]
    )
