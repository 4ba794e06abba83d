"""Clean the hourly weather readings and build hourly, half-hourly and daily series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, to_date

from lotcast.functions.periods import STUDY_PERIODS, in_periods
from lotcast.operators.interpolation import fill_gaps, from_tenths, to_tenths, upsample
from lotcast.operators.latest import get_latest_records
from lotcast.plans.reports import write_with_null_report
from lotcast.schemas import WEATHER_MEASURES
from lotcast.session import generate_run_dir
from lotcast.sources.inputs import read_input
from lotcast.sources.partitions import by_month
from lotcast.sources.table import Table

# A null in these columns means no precipitation; a null in any other measure is a sensor fault.
PRECIPITATION = ("rainfall_mm", "snowfall_cm")
NON_PRECIPITATION_MEASURES = tuple(
    measure for measure in WEATHER_MEASURES if measure not in PRECIPITATION
)


def apply_weather_corrections(readings: DataFrame) -> DataFrame:
    """Keep the latest reading per station and hour, and fill null precipitation with 0."""
    valid_readings = readings.filter("ts IS NOT NULL").select(
        "station_id", "ts", "reading_id", *WEATHER_MEASURES
    )
    return (
        get_latest_records(valid_readings, ["station_id", "ts"], ["reading_id"])
        .drop("reading_id")
        .fillna(0.0, PRECIPITATION)
    )


def get_hourly_weather(readings: DataFrame) -> DataFrame:
    """Filter the readings to the study periods and run :func:`apply_weather_corrections`."""
    return apply_weather_corrections(readings.filter(in_periods()))


def rounded_slots(hourly: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Fill and upsample hourly weather, rounding half to even: humidity to an integer, the rest to one decimal."""
    decimal_measures = [
        measure for measure in WEATHER_MEASURES if measure != "humidity"
    ]
    scaled_df = hourly.withColumns(
        {measure: to_tenths(measure) for measure in decimal_measures}
    )
    return upsample(
        scaled_df, ["station_id"], WEATHER_MEASURES, STUDY_PERIODS, days
    ).withColumns(
        {
            "humidity": expr("int(rint(humidity))"),
            **{measure: from_tenths(measure) for measure in decimal_measures},
        }
    )


def build_weather_slots(readings: DataFrame) -> DataFrame:
    """Build each station's gap-free half-hourly series, from its first to its last reading in each study period."""
    return rounded_slots(get_hourly_weather(readings)).drop("gap_hours")


def get_half_hourly_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the half-hourly weather table, partitioned by month to limit rewrites when readings arrive late."""
    return Table(
        spark,
        f"{out_dir}/weather_half_hourly",
        [by_month("ts")],
        sort_by=["station_id", "ts"],
    )


def weather_half_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsample the hourly weather readings to the half-hourly series that is joined into the feature table.

    Publishes ``weather_half_hourly`` and ``weather_half_hourly_nulls``. Nulls remain only for measures that a
    station never reported.
    """
    table = get_half_hourly_table(spark, out_dir or generate_run_dir(spark))
    return write_with_null_report(
        table, build_weather_slots(read_input(spark, data_dir, "weather_readings"))
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the hourly weather and count the values imputed for sensor faults in each reading."""
    filled_count_sql = " + ".join(
        f"int({measure}_source NOT IN ('measured', 'none'))"
        for measure in NON_PRECIPITATION_MEASURES
    )
    hourly = get_hourly_weather(read_input(spark, data_dir, "weather_readings"))
    return fill_gaps(hourly, ["station_id"], WEATHER_MEASURES).selectExpr(
        *hourly.columns, f"{filled_count_sql} AS filled_count"
    )


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weather per station and day, using the hourly readings to avoid double-counting rainfall."""
    return (
        get_hourly_weather(read_input(spark, data_dir, "weather_readings"))
        .groupBy("station_id", to_date("ts").alias("slot_date"))
        .agg(
            count("*").alias("reading_count"),
            avg("temp_c").alias("mean_temp_c"),
            F.min("temp_c").alias("min_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
            *(F.sum(measure).alias(measure) for measure in PRECIPITATION),
        )
    )
