"""Clean hourly air quality readings and build graded half-hourly series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, to_date

from lotcast.functions.air_quality import (
    ERROR_CODES,
    GRADE_BOUNDS,
    GRADES,
    grade,
    nullify_error_codes,
)
from lotcast.functions.clock import parse_hour_code
from lotcast.functions.periods import PERIODS_EXCLUDING_GAP
from lotcast.operators.columns import with_columns_evaluated_once
from lotcast.operators.interpolation import fill_gaps, from_tenths, to_tenths, upsample
from lotcast.operators.latest import get_latest_records
from lotcast.plans.reports import write_with_null_report
from lotcast.schemas import AIR_MEASURES
from lotcast.session import generate_run_dir
from lotcast.sources.inputs import read_input
from lotcast.sources.table import Table

# The half-hourly table used for model training treats only this code as missing.
TRAINING_ERROR_CODES = (-999,)


def parse_air_timestamps(readings: DataFrame) -> DataFrame:
    """Parse ``time_code`` into ``ts`` and drop readings without a valid timestamp."""
    return with_columns_evaluated_once(
        readings, {"ts": parse_hour_code("time_code")}
    ).filter("ts IS NOT NULL")


def get_hourly_air(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by station and hour, keeping the latest correction (highest ``reading_id``)."""
    parsed = parse_air_timestamps(readings).select(
        "station_id", "ts", "reading_id", *AIR_MEASURES
    )
    return get_latest_records(parsed, ["station_id", "ts"], ["reading_id"]).drop(
        "reading_id"
    )


def clear_error_codes(
    hourly: DataFrame, error_codes: Sequence[int] = ERROR_CODES
) -> DataFrame:
    """Replace sensor error codes with null."""
    return hourly.withColumns(
        {measure: nullify_error_codes(measure, error_codes) for measure in AIR_MEASURES}
    )


def graded_slots(
    hourly: DataFrame, keys: Sequence[str], days: DataFrame | None = None
) -> DataFrame:
    """Gap-fill and upsample hourly air series. Values are graded before they are rounded to one decimal."""
    tenths = hourly.withColumns(
        {measure: to_tenths(measure) for measure in AIR_MEASURES}
    )
    return upsample(tenths, keys, AIR_MEASURES, PERIODS_EXCLUDING_GAP, days).select(
        *keys,
        "ts",
        *(from_tenths(measure).alias(measure) for measure in AIR_MEASURES),
        *(
            grade(m, [10 * bound for bound in GRADE_BOUNDS[m]]).alias(f"{m}_grade")
            for m in AIR_MEASURES
        ),
        "gap_hours",
    )


def build_air_slots(
    readings: DataFrame, error_codes: Sequence[int] = TRAINING_ERROR_CODES
) -> DataFrame:
    """Build each station's gap-filled, graded half-hourly series, excluding the gap between study periods."""
    return graded_slots(
        clear_error_codes(get_hourly_air(readings), error_codes), ["station_id"]
    ).drop("gap_hours")


def air_half_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert hourly air readings into the graded half-hourly series used by the feature table.

    Writes ``air_half_hourly`` and ``air_half_hourly_nulls``. Nulls remain only for a pollutant that a station
    never measured.
    """
    table = Table(spark, f"{out_dir or generate_run_dir(spark)}/air_half_hourly")
    return write_with_null_report(
        table, build_air_slots(read_input(spark, data_dir, "air_readings"))
    )


def air_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out all error codes in the hourly air readings and fill the gaps, recording each value's source."""
    hourly = clear_error_codes(
        get_hourly_air(read_input(spark, data_dir, "air_readings"))
    )
    return fill_gaps(hourly, ["station_id"], AIR_MEASURES)


def air_grade_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slot counts by grade, the worst grade and the peak value per station, day and pollutant."""
    stack_args = ", ".join(
        f"'{measure}', {measure}, {measure}_grade" for measure in AIR_MEASURES
    )
    return (
        build_air_slots(read_input(spark, data_dir, "air_readings"))
        .selectExpr(
            "station_id",
            "to_date(ts) AS slot_date",
            f"stack({len(AIR_MEASURES)}, {stack_args}) AS (measure_name, measured, grade)",
        )
        .filter("grade IS NOT NULL")
        .groupBy("station_id", "slot_date", "measure_name")
        .agg(
            *(
                expr(f"count_if(grade = {level}) AS grade{level}_slots")
                for level in GRADES
            ),
            F.max("grade").alias("worst_grade"),
            F.max("measured").alias("peak_value"),
        )
    )


def event_series_grade_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count half-hour slots per day and grade for sensors that report at irregular intervals.

    Each ``event_type`` in ``events`` is treated as a sensor. Its hourly means are upsampled and graded like PM10.
    """
    hour_start = expr(
        "CAST(to_date(ts) AS TIMESTAMP_NTZ) + INTERVAL '1' HOUR * hour(ts)"
    )
    hourly = (
        read_input(spark, data_dir, "events")
        .filter(
            "event_type IS NOT NULL AND ts IS NOT NULL AND abs(value) < double('inf')"
        )
        .groupBy("event_type", hour_start.alias("ts"))
        .agg(avg("value").alias("value"))
    )
    # Round so that floating-point error in the mean cannot push a boundary value into the next grade.
    grade_col = grade("round(value, 6)", GRADE_BOUNDS["pm10"])
    return (
        upsample(hourly, ["event_type"], ["value"])
        .groupBy(
            "event_type", to_date("ts").alias("slot_date"), grade_col.alias("grade")
        )
        .agg(count("*").alias("slot_count"))
    )
