"""Incrementally maintained stores of each station's half-hourly weather and air quality series.

The unit of work is a *station week*. A week is *touched* if it has new readings. Interpolation propagates a value up to
the next known one, at any distance, so for each measure the weeks up to the nearest ones that also contain it are
*stale*. Recomputing them also takes the nearest weeks beyond them that contain each measure, so those are *needed* too.
All three flags are derived from a small metadata table of the measures in each station week. A nightly batch therefore
reads three weeks per station, even for a station that lacks a measure entirely.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from lotcast.functions.clock import hour_code_between_sql
from lotcast.functions.periods import in_periods
from lotcast.operators.joins import merge_time_ranges, within_ranges
from lotcast.operators.latest import get_latest_records
from lotcast.plans.air.series import (
    TRAINING_ERROR_CODES,
    clear_error_codes,
    graded_slots,
    parse_air_timestamps,
)
from lotcast.plans.features.weeks import (
    WEEK,
    checksum_rows,
    filter_by_weeks,
    truncate_to_week,
    collect_week_starts,
)
from lotcast.plans.weather.series import (
    PRECIPITATION,
    NON_PRECIPITATION_MEASURES,
    rounded_slots,
)
from lotcast.schemas import AIR_MEASURES, WEATHER_MEASURES
from lotcast.session import generate_run_dir, staged, temporary_staging
from lotcast.sources.inputs import read_input
from lotcast.sources.ledger import FileLedger
from lotcast.sources.merges import replace_by_keys
from lotcast.sources.partitions import by_month
from lotcast.sources.table import Table

_SLOT_KEY = ["station_id", "ts"]
_STATION_WEEK_KEY = ["station_id", "week_start"]
_STATION_WEEK_WINDOW = "OVER (PARTITION BY station_id ORDER BY week_start)"


class SeriesSpec(NamedTuple):
    """Specification for transforming the ``<name>_readings`` table into slots.

    ``usable`` returns the valid readings, with a ``ts`` column and nulls for missing ``sensed`` measures. ``slots``
    upsamples them, given one row per hour. ``scan_filter`` matches all raw readings in the given weeks.
    """

    name: str
    sensed: Sequence[str]
    usable: Callable[[DataFrame], DataFrame]
    slots: Callable[[DataFrame], DataFrame]
    scan_filter: Callable[[Sequence[datetime]], Column]


def _clean_weather_readings(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(in_periods())
        .select(*_SLOT_KEY, "reading_id", *WEATHER_MEASURES)
        .fillna(0.0, PRECIPITATION)
    )


def _clean_air_readings(readings: DataFrame) -> DataFrame:
    return clear_error_codes(
        parse_air_timestamps(readings).select(*_SLOT_KEY, "reading_id", *AIR_MEASURES),
        TRAINING_ERROR_CODES,
    )


def _build_time_code_filter(starts: Sequence[datetime]) -> Column:
    return F.expr(
        " OR ".join(
            hour_code_between_sql("time_code", *bounds)
            for bounds in merge_time_ranges(starts, WEEK)
        )
    )


WEATHER = SeriesSpec(
    "weather",
    NON_PRECIPITATION_MEASURES,
    _clean_weather_readings,
    rounded_slots,
    partial(within_ranges, "ts", length=WEEK),
)
AIR = SeriesSpec(
    "air",
    AIR_MEASURES,
    _clean_air_readings,
    partial(graded_slots, keys=["station_id"]),
    _build_time_code_filter,
)


def plan_week_refresh(
    existing: DataFrame, incoming: DataFrame, flags: Sequence[str]
) -> DataFrame:
    """Flag the ``existing`` and ``incoming`` station weeks with ``is_touched``, ``is_stale`` and ``is_needed``.

    Each column in ``flags`` indicates whether a week contains one measure. A touched week retains its previous flags,
    since a correction that removes a value affects the same range as one that adds it. ``span`` is the number of weeks
    until the station's next row, because a batch can create slots in weeks that have none.
    """

    def lag_or_lead_sql(expr: str) -> str:
        return " OR ".join(
            f"{func}({expr}) IGNORE NULLS {_STATION_WEEK_WINDOW}"
            for func in ("lag", "lead")
        )

    is_affected = " OR ".join(
        lag_or_lead_sql(f"if({flag}, is_touched, NULL)") for flag in flags
    )
    is_needed = " OR ".join(
        f"{flag} AND (is_stale OR {lag_or_lead_sql(f'if({flag} OR is_stale, is_stale, NULL)')})"
        for flag in flags
    )
    span = f"coalesce(datediff(to_date(lead(week_start) {_STATION_WEEK_WINDOW}), to_date(week_start)) DIV 7, 1) AS span"
    return (
        existing.unionByName(
            incoming.withColumn("is_touched", lit(True)), allowMissingColumns=True
        )
        .groupBy(_STATION_WEEK_KEY)
        .agg(
            *(
                F.expr(f"bool_or({name}) IS TRUE AS {name}")
                for name in (*flags, "is_touched")
            )
        )
        .withColumn("is_stale", F.expr(f"(is_touched OR {is_affected}) IS TRUE"))
        .selectExpr(
            *_STATION_WEEK_KEY,
            "is_touched",
            "is_stale",
            f"({is_needed}) IS TRUE AS is_needed",
            span,
        )
    )


class SeriesStore:
    """Manages ``<kind>_store`` (all stations' slots, partitioned by month) and its ``<kind>_weeks`` metadata table.

    Each station week has a ``slots_hash``, so consumers can detect changes without reading the slots.
    """

    def __init__(self, spark: SparkSession, out_dir: str, kind: SeriesSpec):
        self.kind = kind
        self.table = Table(
            spark, f"{out_dir}/{kind.name}_store", [by_month("ts")], sort_by=_SLOT_KEY
        )
        self.weeks = Table(spark, f"{out_dir}/{kind.name}_weeks")
        # Every reading has a timestamp, so has_ts tracks the slot grid just as the other flags track its values.
        self._flags = {
            f"has_{column}": count(column) > 0 for column in ("ts", *kind.sensed)
        }

    @classmethod
    def following(
        cls, spark: SparkSession, data_dir: str, out_dir: str, kind: SeriesSpec
    ) -> "SeriesStore":
        """Ingest new files from ``data_dir`` and return the store, rebuilding it if an ingested file has changed."""
        store = cls(spark, out_dir, kind)
        ledger = FileLedger(spark, data_dir, f"{kind.name}_readings")
        if not ledger.is_noted(ledger_path := f"{store.table.path}_files"):
            store.refresh(
                read_input(spark, data_dir, ledger.name), ledger.arrivals(ledger_path)
            )
            ledger.note(ledger_path)
        return store

    def refresh(self, readings: DataFrame, new_readings: DataFrame | None) -> None:
        """Update the store to contain the slots for all ``readings``.

        ``new_readings`` must include every reading not yet ingested; pass None for a full rebuild. The weeks table is
        written last, so retrying after an interruption plans the same work and completes it.
        """
        self.table.resume()
        self.weeks.resume()
        with temporary_staging(readings.sparkSession):
            if new_readings is None or not (
                self.table.exists() and self.weeks.exists()
            ):
                hourly = _get_latest_corrections(self.kind.usable(readings))
                self.weeks.write(
                    self._summary(hourly, self.table.write(self._slots(hourly)))
                )
            else:
                new_weeks = self._held(self.kind.usable(new_readings))
                plan = plan_week_refresh(
                    self.weeks.read(), new_weeks, list(self._flags)
                )
                self._recompute(staged(plan.filter("is_stale OR is_needed")), readings)

    def slots_in(self, weeks: DataFrame) -> DataFrame:
        """Read the stored slots for the given station weeks, listing only the month partitions they overlap."""
        week_bounds = weeks.selectExpr(
            "explode(array(week_start, week_start + INTERVAL 6 DAYS)) AS ts"
        )
        return filter_by_weeks(
            self.table.rows(self.table.partitions_of(week_bounds)), weeks, "station_id"
        )

    def _recompute(self, plan: DataFrame, readings: DataFrame) -> None:
        """Recompute stale weeks, scanning only the needed weeks and rewriting only partitions with changed slots."""
        needed = plan.filter("is_needed")
        touched = plan.filter("is_touched")
        if not (starts := collect_week_starts(needed)):
            return
        stale = (
            plan.filter("is_stale")
            .selectExpr(*_STATION_WEEK_KEY, "explode(sequence(0, span - 1)) AS later")
            .selectExpr(
                "station_id", "week_start + INTERVAL 7 DAYS * later AS week_start"
            )
        )
        scanned = self.kind.usable(readings.filter(self.kind.scan_filter(starts)))
        hourly = _get_latest_corrections(filter_by_weeks(scanned, needed, "station_id"))
        recomputed = staged(filter_by_weeks(self._slots(hourly), stale, "station_id"))
        changed = staged(recomputed.subtract(self.slots_in(stale)))
        replace_by_keys(self.table, changed.select(_SLOT_KEY), changed)

        old = self.weeks.read()
        new = self._summary(filter_by_weeks(hourly, touched, "station_id"), recomputed)
        merged_cols = (
            coalesce(new[name], old[name]).alias(name)
            for name in (*self._flags, "slots_hash")
        )
        self.weeks.write(
            old.join(new, _STATION_WEEK_KEY, "full").select(
                *_STATION_WEEK_KEY, *merged_cols
            )
        )

    def _slots(self, hourly: DataFrame) -> DataFrame:
        return self.kind.slots(hourly).drop("gap_hours")

    def _held(self, df: DataFrame) -> DataFrame:
        return df.groupBy("station_id", truncate_to_week("ts")).agg(
            *(flag.alias(name) for name, flag in self._flags.items())
        )

    def _summary(self, hourly: DataFrame, slots: DataFrame) -> DataFrame:
        hashes = slots.groupBy("station_id", truncate_to_week("ts")).agg(
            checksum_rows(slots).alias("slots_hash")
        )
        return self._held(hourly).join(hashes, _STATION_WEEK_KEY, "full")


def _get_latest_corrections(valid_readings: DataFrame) -> DataFrame:
    return staged(
        get_latest_records(valid_readings, _SLOT_KEY, ["reading_id"]).drop("reading_id")
    )


def weather_series_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the ``weather_half_hourly`` rows in ``weather_store``, recomputing only the weeks a batch affects."""
    return SeriesStore.following(
        spark, data_dir, out_dir or generate_run_dir(spark), WEATHER
    ).table.rows()


def air_series_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the ``air_half_hourly`` rows in ``air_store``, recomputing only the weeks a batch affects."""
    return SeriesStore.following(
        spark, data_dir, out_dir or generate_run_dir(spark), AIR
    ).table.rows()
