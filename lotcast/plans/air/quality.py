"""Data quality checks on raw air readings: time codes, value profiles, outages and site-to-station matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from lotcast.functions.air_quality import is_error_code, nullify_error_codes
from lotcast.functions.clock import get_hour_code_status, parse_hour_code
from lotcast.operators.columns import unpivot_measures
from lotcast.operators.joins import find_substring_matches, join_lookup
from lotcast.operators.quantiles import QUARTILES, describe, value_counts
from lotcast.operators.series import with_nearest_non_null
from lotcast.plans.air.series import (
    clear_error_codes,
    get_hourly_air,
    parse_air_timestamps,
)
from lotcast.schemas import AIR_MEASURES
from lotcast.session import generate_run_dir
from lotcast.sources.inputs import read_input
from lotcast.sources.table import Table


def air_clock_parse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the feed's 01-to-24 hour codes into timestamps and add each code's validation status as ``verdict``.

    Writes readings with invalid codes to ``air_quarantine``, with all their columns plus ``verdict``.
    """
    out_dir = out_dir or generate_run_dir(spark)
    readings = read_input(spark, data_dir, "air_readings")
    code_status = get_hour_code_status("time_code")
    invalid_readings = (
        readings.withColumn("verdict", code_status).filter("verdict != 'ok'").distinct()
    )
    Table(spark, f"{out_dir}/air_quarantine").write(invalid_readings)
    time_codes = readings.select("reading_id", "station_id", "time_code").distinct()
    return time_codes.withColumns(
        {"verdict": code_status, "ts": parse_hour_code("time_code")}
    )


def air_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw air readings per station and pollutant: error codes, missing values and exact statistics."""
    keys = ["station_id", "measure_name"]
    unpivoted = unpivot_measures(
        parse_air_timestamps(read_input(spark, data_dir, "air_readings")),
        ["station_id"],
        AIR_MEASURES,
    )
    counts = value_counts(unpivoted, keys, "measured").withColumns(
        {"is_error": is_error_code("value"), "value": nullify_error_codes("value")}
    )
    return describe(
        counts, keys, QUARTILES, expr("sum(if(is_error, frequency, 0)) AS error_count")
    ).selectExpr(
        *keys,
        "row_count",
        "error_count",
        "null_count AS missing_count",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def air_outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs of consecutive missing readings that need gap filling, per station and pollutant.

    ``gap_kind`` is ``inner`` between two non-null values, ``leading`` or ``trailing`` at either end of the series, and
    ``whole`` if the entire series is null.
    """
    hourly = clear_error_codes(
        get_hourly_air(read_input(spark, data_dir, "air_readings"))
    )
    stack_args = ", ".join(
        f"'{m}', {m}, {m}_micros_before, {m}_micros_after" for m in AIR_MEASURES
    )
    gap_kind = """CASE WHEN known_before IS NULL THEN if(known_after IS NULL, 'whole', 'leading')
                       ELSE if(known_after IS NULL, 'trailing', 'inner') END AS gap_kind"""
    # The timestamps of the previous and next non-null values uniquely identify a run.
    return (
        with_nearest_non_null(hourly, ["station_id"], AIR_MEASURES)
        .selectExpr(
            "station_id",
            "ts",
            f"stack({len(AIR_MEASURES)}, {stack_args}) AS (measure_name, measured, known_before, known_after)",
        )
        .filter("measured IS NULL")
        .groupBy("station_id", "measure_name", "known_before", "known_after")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("reading_count"),
        )
        .selectExpr(
            "station_id",
            "measure_name",
            "first_ts",
            "last_ts",
            "reading_count",
            gap_kind,
        )
    )


def site_air_station_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's candidate air stations (those whose name contains its district) with their hourly coverage."""
    sites = read_input(spark, data_dir, "sites")
    readings = read_input(spark, data_dir, "air_readings")
    station_districts = find_substring_matches(
        readings, "station_name", sites, "district"
    )
    # Aggregate before joining to sites, so readings do not fan out across sites in the same district.
    station_coverage = (
        join_lookup(
            parse_air_timestamps(readings), station_districts, ["station_name"], "inner"
        )
        .groupBy("district", "station_id")
        .agg(
            count_distinct("ts").alias("hour_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return join_lookup(sites, station_coverage, ["district"], "inner").selectExpr(
        "site_id",
        "station_id",
        "hour_count",
        "first_ts",
        "last_ts",
        "station_id <=> air_station_id AS is_assigned",
    )
