"""Estimate parked vehicles for car park capacity planning, using the planners' higher demand assumptions."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lotcast.functions.clock import extract_time_fields
from lotcast.functions.forecasts import is_full
from lotcast.functions.opening_hours import within_hours
from lotcast.functions.parking_rules import VERY_BAD_AIR, entering, still_parked
from lotcast.functions.sql_text import (
    try_cast_int_sql,
    time_between_sql,
    factor,
    conditional_factor_sql,
    truncated_product_sql,
)
from lotcast.operators.series import apply_chunked_window
from lotcast.plans.demand.estimate import ESTIMATE_REACH
from lotcast.plans.reports import with_oversized_report
from lotcast.schemas import AIR_MEASURES
from lotcast.sources.inputs import read_history


class PlanningCase(NamedTuple):
    """Assumptions for one planning scenario."""

    car_share: float
    day_staff: int
    night_staff: int
    emergency_cars: int


# Lower bound, midpoint and upper bound of the planning ranges.
PLANNING_CASES = {
    "low": PlanningCase(
        car_share=0.60, day_staff=40, night_staff=20, emergency_cars=15
    ),
    "middle": PlanningCase(
        car_share=0.65, day_staff=45, night_staff=25, emergency_cars=20
    ),
    "high": PlanningCase(
        car_share=0.70, day_staff=50, night_staff=30, emergency_cars=25
    ),
}

# More patients drive on days that reach the rain or snow threshold; fewer vehicles enter when air quality is very bad.
WET_DAY_RAIN_MM = 15
HEAVY_SNOW_CM = 5
WET_DAY_FACTOR = 1.2
VERY_BAD_AIR_FACTOR = 0.95

# Day shift hours (end exclusive), and the allowance for visitors and deliveries around 18:00.
DAY_SHIFT = {"weekday": ("08:00", "20:00"), "saturday": ("08:00", "14:00")}
EVENING_HOURS = ("17:30", "18:30")
EVENING_CARS = 20


def _with_patient_cars(rows: DataFrame, series: str) -> DataFrame:
    entering_cols = {
        f"{case}_entering": entering(f"{case}_arrivals", series)
        for case in PLANNING_CASES
    }
    parked_cols = {
        f"{case}_patient_cars": still_parked(f"{case}_entering", series)
        for case in PLANNING_CASES
    }
    return rows.withColumns(entering_cols).withColumns(parked_cols)


def estimate_parked_cars(slots: DataFrame) -> DataFrame:
    """Add ``is_wet_day``, ``evening_cars`` and each scenario's patient cars, staff cars and ``<case>_estimate``."""
    day_window = Window.partitionBy("site_id", "slot_date")
    # Rainfall is hourly and there are two slots per hour, so halve the sum.
    daily_rainfall = F.round(F.sum("rainfall_mm").over(day_window) / 2, 6)
    conditions = slots.withColumns(extract_time_fields()).withColumns(
        {
            "is_wet_day": (daily_rainfall >= WET_DAY_RAIN_MM)
            | (F.max("snowfall_cm").over(day_window) >= HEAVY_SNOW_CM),
            "is_day_shift": within_hours(DAY_SHIFT),
            "evening_cars": expr(
                f"if({time_between_sql(*EVENING_HOURS)}, {EVENING_CARS}, 0)"
            ),
        }
    )
    weather_factors = (
        conditional_factor_sql("is_wet_day", WET_DAY_FACTOR),
        conditional_factor_sql(VERY_BAD_AIR, VERY_BAD_AIR_FACTOR),
    )
    demand_cols, estimate_cols = {}, {}
    for name, case in PLANNING_CASES.items():
        demand_cols[f"{name}_arrivals"] = expr(
            f"int({truncated_product_sql('bk_total', factor(case.car_share), *weather_factors)})"
        )
        demand_cols[f"{name}_staff_cars"] = expr(
            f"if(is_day_shift, {case.day_staff}, {case.night_staff})"
        )
        total = f"{name}_patient_cars + {name}_staff_cars + {case.emergency_cars} + evening_cars"
        estimate_cols |= {
            f"{name}_estimate": expr(try_cast_int_sql(total)),
            f"{name}_is_full": is_full(total),
        }
    occupancy = apply_chunked_window(
        conditions.withColumns(demand_cols),
        ["site_id"],
        ESTIMATE_REACH,
        _with_patient_cars,
    )
    return occupancy.withColumns(estimate_cols)


def parked_planning_estimate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate parked vehicles per slot under the low, middle and high planning scenarios.

    Assumes 60 to 70 percent of booked patients drive (more on wet days), arriving and leaving as in the standard
    estimate. Fixed allowances are added for staff, emergencies and evening visitors. The breakdown columns come from
    the middle scenario. Estimates are not capped at capacity, since they are used to determine the capacity required.

    If ``out_dir`` is set, writes the result and separately reports rows with a count that overflows INT.
    """
    input_cols = ["is_holiday", "bk_total", "rainfall_mm", "snowfall_cm", *AIR_MEASURES]
    rows = estimate_parked_cars(read_history(spark, data_dir, input_cols)).select(
        "site_id",
        "ts",
        "is_wet_day",
        expr(try_cast_int_sql("middle_patient_cars")).alias("patient_cars"),
        col("middle_staff_cars").alias("staff_cars"),
        lit(PLANNING_CASES["middle"].emergency_cars).alias("emergency_cars"),
        "evening_cars",
        "low_estimate",
        col("middle_estimate").alias("estimate"),
        "high_estimate",
        col("middle_is_full").alias("is_full"),
    )
    count_cols = ["patient_cars", "low_estimate", "estimate", "high_estimate"]
    return with_oversized_report(rows, count_cols, out_dir, "parked_planning_estimate")
