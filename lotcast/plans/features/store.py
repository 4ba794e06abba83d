"""Partitioned feature store that the nightly load updates incrementally instead of rebuilding.

The unit of work is a *site week*. A week is *touched* if it has new records or its weather, air quality or holidays
have changed. A feature row also depends on a few preceding and following records, regardless of the time gap. Weeks
within that many rows of a touched week are therefore *stale*, and weeks within the same distance of a stale week are
*needed* to recompute it. All three flags come from a small metadata table of row counts and condition hashes per week.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from lotcast.operators.joins import join_lookup, within_ranges
from lotcast.plans.bookings.delivered import SMOOTHING_REACH, newest_records
from lotcast.plans.calendar.holidays import holidays
from lotcast.plans.demand.estimate import ESTIMATE_REACH
from lotcast.plans.features.feature_table import feature_rows
from lotcast.plans.features.series_store import AIR, WEATHER, SeriesStore
from lotcast.plans.features.weeks import (
    WEEK,
    checksum_rows,
    filter_by_weeks,
    truncate_to_week,
    collect_week_starts,
)
from lotcast.session import (
    run_concurrently,
    generate_run_dir,
    staged,
    temporary_staging,
)
from lotcast.sources.inputs import read_input
from lotcast.sources.ledger import FileLedger
from lotcast.sources.partitions import partition_by_bucket, by_month
from lotcast.sources.table import Table

_CONTEXT_ROWS = SMOOTHING_REACH + ESTIMATE_REACH
_SLOT_KEY = ["site_id", "ts"]
_SITE_WEEK_KEY = ["site_id", "week_start"]
_SITE_SPAN_KEY = ["site_id", "span_start"]


class Conditions(NamedTuple):
    """Feature inputs other than bookings: sites, weather, air quality and holidays."""

    sites: DataFrame
    weather: SeriesStore
    air: SeriesStore
    holiday_dates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, out_dir: str) -> "Conditions":
        """Load conditions from ``data_dir``, first merging any new readings into the station series in ``out_dir``."""
        holiday_dates = staged(
            holidays(read_input(spark, data_dir, "holiday_payloads"))
        )
        stores = run_concurrently(
            spark,
            partial(SeriesStore.following, spark, data_dir, out_dir),
            [WEATHER, AIR],
        )
        return cls(read_input(spark, data_dir, "sites"), *stores, holiday_dates)

    def features(self, records: DataFrame, weeks: DataFrame | None = None) -> DataFrame:
        """Build features from booking records. If given, ``weeks`` limits the series read and must cover all records."""

        def read_series(store: SeriesStore) -> DataFrame:
            if weeks is None:
                return store.table.rows()
            stations = self.sites.selectExpr(
                "site_id", f"{store.kind.name}_station_id AS station_id"
            )
            return store.slots_in(join_lookup(weeks, stations, ["site_id"], "inner"))

        weather = read_series(self.weather)
        air = read_series(self.air)
        return feature_rows(
            newest_records(records), self.sites, weather, air, self.holiday_dates
        )

    def hashed(self, weeks: DataFrame) -> DataFrame:
        """Add ``conditions``, a change detection hash of each site week's weather, air quality and holidays."""
        df = join_lookup(
            weeks,
            self.sites.select("site_id", "weather_station_id", "air_station_id"),
            ["site_id"],
        )
        for kind, store in (("weather", self.weather), ("air", self.air)):
            station_col = f"{kind}_station_id"
            weekly_hashes = store.weeks.read().selectExpr(
                f"station_id AS {station_col}", "week_start", f"slots_hash AS {kind}"
            )
            df = join_lookup(df, weekly_hashes, [station_col, "week_start"])
        holiday_hashes = self.holiday_dates.groupBy(
            truncate_to_week("holiday_date")
        ).agg(checksum_rows(self.holiday_dates).alias("off"))
        conditions_hash = expr(
            "xxhash64(coalesce(weather, 0), coalesce(air, 0), coalesce(off, 0)) AS conditions"
        )
        return join_lookup(df, holiday_hashes, ["week_start"]).select(
            *weeks.columns, conditions_hash
        )


def flag_neighbouring_weeks(
    weeks: DataFrame, flag_col: str, output_col: str, context_rows: int = _CONTEXT_ROWS
) -> DataFrame:
    """Add ``output_col``, true for site weeks with ``flag_col`` set or fewer than ``context_rows`` rows from such a week.

    An underestimated ``slot_count`` is safe: it only flags extra weeks.
    """
    window_spec = "PARTITION BY site_id ORDER BY week_start"
    cumulative_df = weeks.withColumn(
        "_until", expr(f"sum(slot_count) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)")
    )
    rows_before = "(_until - slot_count)"
    gap_to_previous = f"{rows_before} - lag(if({flag_col}, _until, NULL)) IGNORE NULLS OVER ({window_spec})"
    gap_to_next = f"lead(if({flag_col}, {rows_before}, NULL)) IGNORE NULLS OVER ({window_spec}) - _until"
    is_in_range = expr(
        f"{flag_col} OR coalesce(least({gap_to_previous}, {gap_to_next}) < {context_rows}, false)"
    )
    return cumulative_df.withColumn(output_col, is_in_range).drop("_until")


class FeatureStore:
    """The ``feature_store`` table, partitioned by month and site bucket, and its ``feature_weeks`` metadata table."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.table = Table(
            spark,
            f"{out_dir}/feature_store",
            [by_month("ts"), partition_by_bucket("site_id")],
            sort_by=_SLOT_KEY,
        )
        self.weeks = Table(spark, f"{out_dir}/feature_weeks")

    def refresh(
        self, records: DataFrame, new_records: DataFrame | None, conditions: Conditions
    ) -> DataFrame:
        """Update the store to contain the feature rows for all ``records``, and return those rows.

        ``new_records`` must include every record not yet processed; pass None for a full rebuild. The week metadata is
        written last, so retrying an interrupted call detects the same work and completes it.
        """
        self.table.resume()
        self.weeks.resume()
        with temporary_staging(records.sparkSession):
            if new_records is None or not (self.table.exists() and self.weeks.exists()):
                features_df = self.table.write(conditions.features(records))
                weeks = conditions.hashed(_count_slots_per_week(features_df))
            else:
                weeks = staged(self._planned_weeks(new_records, conditions))
                self._recompute(weeks.filter("is_needed"), records, conditions)
            self.weeks.write(weeks.select(*_SITE_WEEK_KEY, "slot_count", "conditions"))
        return self.table.rows()

    def _planned_weeks(
        self, new_records: DataFrame, conditions: Conditions
    ) -> DataFrame:
        """Return all site weeks with ``is_stale`` and ``is_needed`` flags. New records may update or insert slots."""
        incoming_weeks = _count_slots_per_week(
            new_records.filter("ts IS NOT NULL").select(_SLOT_KEY).distinct()
        )
        stored_weeks = self.weeks.read().withColumnsRenamed(
            {"slot_count": "known_count", "conditions": "known_conditions"}
        )
        weeks = conditions.hashed(
            stored_weeks.join(incoming_weeks, _SITE_WEEK_KEY, "full")
        ).selectExpr(
            *_SITE_WEEK_KEY,
            "conditions",
            "slot_count IS NOT NULL OR conditions != known_conditions AS is_touched",
            "greatest(slot_count, known_count) AS slot_count",
        )
        return flag_neighbouring_weeks(
            flag_neighbouring_weeks(weeks, "is_touched", "is_stale"),
            "is_stale",
            "is_needed",
        )

    def _recompute(
        self, needed_weeks: DataFrame, records: DataFrame, conditions: Conditions
    ) -> None:
        """Recompute stale weeks, scanning only ``needed_weeks`` and rewriting only partitions with changed rows."""
        if not (week_starts := collect_week_starts(needed_weeks)):
            return
        week_filter = within_ranges("ts", week_starts, WEEK)
        features_df = conditions.features(
            filter_by_weeks(records.filter(week_filter), needed_weeks, "site_id"),
            needed_weeks,
        )
        recomputed_df = staged(
            filter_by_weeks(features_df, needed_weeks.filter("is_stale"), "site_id")
        )
        changed_spans = staged(
            find_changed_spans(
                recomputed_df,
                self.table.rows(self.table.partitions_of(recomputed_df)).filter(
                    week_filter
                ),
            )
        )
        if partitions := self.table.partitions_of(
            changed_spans.withColumnRenamed("span_start", "ts")
        ):
            unchanged_df = join_lookup(
                _with_span_start(self.table.rows(partitions)),
                changed_spans,
                _SITE_SPAN_KEY,
                "left_anti",
            )
            merged_df = unchanged_df.unionByName(
                join_lookup(
                    _with_span_start(recomputed_df),
                    changed_spans,
                    _SITE_SPAN_KEY,
                    "left_semi",
                )
            )
            self.table.replace(partitions, merged_df.drop("span_start"))


def find_changed_spans(recomputed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return ``site_id`` and ``span_start`` of the recomputed spans (site weeks split at month ends) that changed.

    Spans are compared by checksum. Each task aggregates its rows locally, so the rows themselves are never shuffled.
    """
    new_checksums, stored_checksums = (
        _with_span_start(df).groupBy(_SITE_SPAN_KEY).agg(checksum_rows(recomputed_df))
        for df in (recomputed_df, stored_df)
    )
    return new_checksums.subtract(stored_checksums).select(_SITE_SPAN_KEY)


def _with_span_start(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "span_start",
        expr("greatest(trunc(to_date(ts), 'week'), trunc(to_date(ts), 'month'))"),
    )


def _count_slots_per_week(slots: DataFrame) -> DataFrame:
    return slots.groupBy("site_id", truncate_to_week("ts")).agg(
        count("*").alias("slot_count")
    )


def feature_store_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``feature_store`` to match the output of ``feature_table_build``.

    Handles new and corrected bookings, late readings, station reassignments and newly announced holidays. A rewritten
    or deleted ``booking_slots`` file triggers a full rebuild.
    """
    out_dir = out_dir or generate_run_dir(spark)
    ledger = FileLedger(spark, data_dir, "booking_slots")
    ledger_path = f"{out_dir}/feature_merged_files"
    records = read_input(spark, data_dir, "booking_slots")
    conditions = Conditions.read(spark, data_dir, out_dir)
    features_df = FeatureStore(spark, out_dir).refresh(
        records, ledger.arrivals(ledger_path), conditions
    )
    ledger.note(ledger_path)
    return features_df
