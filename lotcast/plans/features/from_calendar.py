"""Build feature tables from calendar-based expected bookings for sites that have no booking data yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotcast.plans.air.files import build_district_air_slots, read_air_files
from lotcast.plans.bookings.expected import expected_slots
from lotcast.plans.calendar.holidays import read_holidays
from lotcast.plans.calendar.site_calendar import site_days
from lotcast.plans.features.feature_table import feature_rows, stored_series
from lotcast.plans.weather.files import build_landed_weather_slots, read_weather_files
from lotcast.session import generate_run_dir, stage_concurrently
from lotcast.sources.inputs import read_input
from lotcast.sources.table import Table


def expected_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build labelled feature rows for each site's full calendar from expected bookings and station readings.

    This provides training data before a site has supplied any of its own. Writes ``expected_features``.
    """
    out_dir = out_dir or generate_run_dir(spark)
    sites = read_input(spark, data_dir, "sites")
    holidays = read_holidays(spark, data_dir)
    bookings, holidays = stage_concurrently(expected_slots(sites, holidays), holidays)
    features = feature_rows(
        bookings, sites, *stored_series(spark, data_dir, out_dir), holidays
    )
    return Table(spark, f"{out_dir}/expected_features").write(features)


def landed_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Build labelled feature rows for each site's full calendar directly from the raw weather and air files.

    Requires no readings tables or assigned air stations, since air quality is joined by district. All gaps between
    two readings in the same period are interpolated. Writes ``landed_features``.
    """
    sites = read_input(spark, data_dir, "sites")
    holidays = read_holidays(spark, data_dir)
    # Restrict to site days, since gap filling can make a series far longer than the calendars it is joined with.
    days = site_days(sites, holidays).join(sites, "site_id")
    station_days = days.withColumnRenamed("weather_station_id", "station_id")
    bookings, weather, air, holidays = stage_concurrently(
        expected_slots(sites, holidays),
        build_landed_weather_slots(
            read_weather_files(spark, landing_dir or data_dir), station_days
        ).drop("gap_hours"),
        build_district_air_slots(
            read_air_files(spark, landing_dir or data_dir), sites, days
        ).drop("gap_hours"),
        holidays,
    )
    # Force a sort-merge join: interpolated series compress so well that Spark would broadcast millions of rows.
    weather = weather.hint("merge")
    air = air.hint("merge")
    district_sites = sites.withColumn("air_station_id", col("district"))
    features = feature_rows(
        bookings,
        district_sites,
        weather,
        air.withColumnRenamed("district", "station_id"),
        holidays,
    )
    return Table(spark, f"{out_dir or generate_run_dir(spark)}/landed_features").write(
        features
    )
