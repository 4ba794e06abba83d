"""Upsert late-arriving readings into the half-hourly weather table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from lotcast.functions.clock import to_timestamp_literal
from lotcast.functions.periods import in_periods
from lotcast.operators.joins import join_lookup
from lotcast.plans.weather.series import (
    NON_PRECIPITATION_MEASURES,
    get_half_hourly_table,
    get_hourly_weather,
    build_weather_slots,
)
from lotcast.schemas import WEATHER_MEASURES
from lotcast.session import generate_run_dir, staged
from lotcast.sources.inputs import list_input_files, read_input
from lotcast.sources.merges import replace_by_keys
from lotcast.sources.table import Table

LATE_AFTER_HOURS = 48

# Lookback window for finding an hour with all measures before a late reading. If none exists, recompute the full series.
ANCHOR_SEARCH_DAYS = 30

_SLOT_KEY = ["station_id", "ts"]
_IS_LATE = f"received_at > ts + INTERVAL {LATE_AFTER_HOURS} HOURS"


def find_changed_slots(
    existing_slots: DataFrame, recomputed_slots: DataFrame
) -> DataFrame:
    """Return the recomputed slots that are new or changed, with ``change_kind`` set to ``inserted`` or ``updated``."""
    measures_sql = f"struct({', '.join(WEATHER_MEASURES)})"
    return (
        recomputed_slots.join(
            existing_slots.selectExpr(*_SLOT_KEY, f"{measures_sql} AS stored"),
            _SLOT_KEY,
            "left",
        )
        .filter(f"stored IS NULL OR stored != {measures_sql}")
        .selectExpr(
            *_SLOT_KEY,
            "if(stored IS NULL, 'inserted', 'updated') AS change_kind",
            *WEATHER_MEASURES,
        )
    )


def find_recompute_starts(readings: DataFrame, late_readings: DataFrame) -> DataFrame:
    """Find the recompute start time (``since``) for each station with late readings; null means the full series.

    This is the last hour before the late readings with all measures present, because interpolation never crosses it.
    """
    first_late = staged(
        late_readings.groupBy("station_id").agg(F.min("ts").alias("first_late"))
    )
    lookback_ranges = first_late.withColumn(
        "since", col("first_late") - timedelta(days=ANCHOR_SEARCH_DAYS)
    )
    lookback_readings = filter_readings_since(readings, lookback_ranges).filter(
        "ts < first_late"
    )
    anchors = (
        get_hourly_weather(lookback_readings)
        .dropna(subset=NON_PRECIPITATION_MEASURES)
        .groupBy("station_id")
        .agg(F.max("ts").alias("since"))
    )
    return first_late.join(anchors, "station_id", "left").drop("first_late")


def filter_readings_since(readings: DataFrame, start_times: DataFrame) -> DataFrame:
    """Return readings at or after ``since`` for each station in ``start_times``, or all of them if ``since`` is null.

    To prune the scan, push down the earliest start time and the ID range of the stations that need their full history.
    """
    full_history_id = when(isnull("since"), col("station_id"))
    earliest_start, min_station_id, max_station_id = start_times.agg(
        F.min("since"), F.min(full_history_id), F.max(full_history_id)
    ).first()
    is_recent = expr(f"ts >= {to_timestamp_literal(earliest_start or datetime.max)}")
    pruned_readings = readings.filter(
        is_recent | col("station_id").between(min_station_id, max_station_id)
    )
    return join_lookup(pruned_readings, start_times, ["station_id"], "inner").filter(
        "since IS NULL OR ts >= since"
    )


def merge_late_readings(
    table: Table, change_log: Table, readings: DataFrame, late_readings: DataFrame
) -> DataFrame:
    """Update ``table`` to match ``readings``, assuming it lacks only ``late_readings``, and return the changed slots.

    Only the tail of each affected series is recomputed. Only the matching monthly partitions are read, and only
    those with a changed slot are rewritten.
    """
    recomputed_slots = staged(
        build_weather_slots(
            filter_readings_since(
                readings, staged(find_recompute_starts(readings, late_readings))
            )
        )
    )
    changes = change_log.write(
        find_changed_slots(
            table.rows(table.partitions_of(recomputed_slots)), recomputed_slots
        )
    )
    replace_by_keys(table, changes.select(*_SLOT_KEY), changes.drop("change_kind"))
    return changes


def weather_late_rows_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert late and corrected readings into the half-hourly weather table and return the changed slots.

    If ``weather_half_hourly`` isn't published yet, it is first built from the readings received within 48 hours.
    ``weather_merged_files`` tracks the processed input files. Each run merges the readings from all other files,
    regardless of when they were received. One reading can change every interpolated slot around it. The changes are
    published as ``weather_changes``.
    """
    out_dir = out_dir or generate_run_dir(spark)
    # At-least-once: list files before reading and checkpoint them after the merge, so a crash can only cause reprocessing.
    files = list_input_files(spark, data_dir, "weather_readings")
    checkpoint_table = Table(spark, f"{out_dir}/weather_merged_files")
    late_readings = readings = read_input(spark, data_dir, "weather_readings").filter(
        in_periods()
    )
    table = get_half_hourly_table(spark, out_dir)
    table.resume()
    if not table.exists():
        table.write(build_weather_slots(readings.filter(f"NOT {_IS_LATE}")))
        late_readings = readings.filter(_IS_LATE)
    elif checkpoint_table.exists():
        new_files = [
            file.path for file in files.subtract(checkpoint_table.read()).collect()
        ]
        late_readings = read_input(
            spark, data_dir, "weather_readings", new_files
        ).filter(in_periods())
    changes = merge_late_readings(
        table, Table(spark, f"{out_dir}/weather_changes"), readings, late_readings
    )
    checkpoint_table.write(files)
    return changes
