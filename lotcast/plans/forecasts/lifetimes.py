"""Forecast store history: the validity interval and end reason of each forecast.

The live store holds only current state. The history supports point-in-time queries of what a site was shown, and shows
how often withdrawals left a request unanswered. It follows the store's rules: the latest forecast takes precedence,
and a booking change withdraws forecasts issued before it.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, least

from lotcast.functions.clock import to_timestamp_literal, parse_timestamp
from lotcast.functions.sql_text import isin_sql
from lotcast.operators.as_of import join_as_of
from lotcast.operators.joins import join_lookup, within_ranges
from lotcast.operators.latest import get_latest_records
from lotcast.operators.series import with_next_time
from lotcast.plans.bookings.changes import extract_booking_changes
from lotcast.plans.forecasts.candidates import (
    FORECAST_KEY,
    FORECAST_SLOT,
    NEWEST_FORECAST,
    stored_candidates,
)
from lotcast.plans.forecasts.store import forecast_table
from lotcast.schemas import HORIZONS
from lotcast.session import generate_run_dir, staged, temporary_staging
from lotcast.sources.inputs import read_input
from lotcast.sources.ledger import FileLedger
from lotcast.sources.merges import replace_by_keys
from lotcast.sources.table import Table

_FORECAST_COLUMNS = ("issued_at", "origin", "origin_id", "predicted_cars")


def compute_lifetimes(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Return each candidate that was ever live, with its interval ``[issued_at, live_until)``, open-ended if null.

    ``ended_by`` is ``replaced``, ``withdrawn`` or null. ``replaced_at`` is the next forecast's issue time, even after
    a withdrawal. A forecast issued exactly at the time of a booking change counts as a replacement. Candidates with the
    same key and issue time are deduplicated, as only the highest-ranked one was ever live.
    """
    deduplicated_df = get_latest_records(
        candidates, [*FORECAST_KEY, "issued_at"], NEWEST_FORECAST
    )
    versions = staged(
        with_next_time(deduplicated_df, FORECAST_KEY, "issued_at", "replaced_at")
    )
    changes = extract_booking_changes(events).selectExpr(
        "site_id", "slot_ts AS target_ts", "changed_at AS ts", "changed_at"
    )
    return (
        join_as_of(versions, "issued_at", changes, FORECAST_SLOT, "changed_at")
        .withColumn("live_until", least("replaced_at", "changed_at_after"))
        .selectExpr(
            *FORECAST_KEY,
            *_FORECAST_COLUMNS,
            "live_until",
            "if(live_until = replaced_at, 'replaced', if(live_until IS NULL, NULL, 'withdrawn')) AS ended_by",
            "replaced_at",
        )
    )


def get_live_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the live store at ``as_of``, given the output of :func:`compute_lifetimes`."""
    as_of_literal = to_timestamp_literal(as_of)
    live_df = history.filter(
        f"issued_at <= {as_of_literal} AND (live_until IS NULL OR live_until > {as_of_literal})"
    )
    return live_df.select(*FORECAST_KEY, *_FORECAST_COLUMNS)


def resolve_requests(requests: DataFrame, history: Table) -> DataFrame:
    """Return each request's lookup ``outcome`` and latest forecast as of the time the request was received.

    The outcome is ``live``, ``withdrawn``, ``not_forecast`` or ``unplaced`` (unknown horizon or missing target time).
    ``predicted_cars`` is set only for live forecasts. Only partitions that match a request are read.
    """
    has_valid_key = f"target_ts IS NOT NULL AND {isin_sql('forecast_type', HORIZONS)}"
    target_ts = parse_timestamp("target_datetime").alias("target_ts")
    distinct_requests = staged(
        requests.select(
            "request_id", "site_id", target_ts, "forecast_type", "received_at"
        ).distinct()
    )
    lookup_keys = distinct_requests.filter(has_valid_key).select(*FORECAST_KEY)
    stored_df = join_lookup(
        history.rows(history.partitions_of(lookup_keys)),
        lookup_keys.distinct(),
        FORECAST_KEY,
        "left_semi",
    )
    versions = stored_df.selectExpr(
        *FORECAST_KEY,
        "issued_at AS ts",
        f"struct({', '.join(_FORECAST_COLUMNS)}, live_until) AS issue",
    )
    outcome = f"""CASE WHEN ({has_valid_key}) IS NOT TRUE THEN 'unplaced'
                       WHEN issue_before IS NULL THEN 'not_forecast'
                       WHEN issue_before.live_until <= received_at THEN 'withdrawn'
                       ELSE 'live' END"""
    return (
        join_as_of(distinct_requests, "received_at", versions, FORECAST_KEY, "issue")
        .withColumn("outcome", expr(outcome))
        .selectExpr(
            *distinct_requests.columns,
            "outcome",
            "issue_before.issued_at",
            "if(outcome = 'withdrawn', issue_before.live_until, NULL) AS withdrawn_at",
            "if(outcome = 'live', issue_before.predicted_cars, NULL) AS predicted_cars",
        )
    )


def find_affected_slots(forecasts: DataFrame, events: DataFrame) -> DataFrame:
    """Return the site and slot keys whose history may be affected by these stored forecasts and booking events."""
    changed_slots = (
        extract_booking_changes(events)
        .selectExpr("site_id", "slot_ts AS target_ts")
        .filter("target_ts IS NOT NULL")
    )
    return (
        stored_candidates(forecasts)
        .select(*FORECAST_SLOT)
        .union(changed_slots)
        .distinct()
    )


def merge_into_history(
    history: Table, forecasts: DataFrame, events: DataFrame, slots: DataFrame
) -> None:
    """Update ``history`` to reflect all ``forecasts`` and ``events``, assuming only ``slots`` are out of date.

    A slot's history depends only on its own rows, so recomputing these slots is enough, even for late-arriving data.
    Only the affected days are scanned, and only partitions with changed slots are rewritten.
    """
    slots = staged(slots)
    days = [
        row[0]
        for row in slots.selectExpr("CAST(to_date(target_ts) AS TIMESTAMP_NTZ)")
        .distinct()
        .collect()
    ]

    def filter_by_slots(df: DataFrame, slot_col: str = "target_ts") -> DataFrame:
        pruned_df = df.filter(within_ranges(slot_col, days, timedelta(days=1)))
        return join_lookup(
            pruned_df,
            slots.withColumnRenamed("target_ts", slot_col),
            ["site_id", slot_col],
            "left_semi",
        )

    recomputed_df = staged(
        compute_lifetimes(
            stored_candidates(filter_by_slots(forecasts)),
            filter_by_slots(events, "slot_ts"),
        )
    )
    stored_df = filter_by_slots(history.rows(history.partitions_of(recomputed_df)))
    changed_slots = staged(
        recomputed_df.subtract(stored_df).select(*FORECAST_SLOT).distinct()
    )
    replace_by_keys(
        history,
        changed_slots,
        join_lookup(recomputed_df, changed_slots, FORECAST_SLOT, "left_semi"),
    )


def refresh_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Table:
    """Merge any new input files into ``forecast_history`` (see :func:`compute_lifetimes`) and return the table.

    The table is rebuilt only if a processed file was modified or deleted. Nothing is written if no input has changed.
    """
    table = forecast_table(
        spark, f"{out_dir or generate_run_dir(spark)}/forecast_history"
    )
    input_names = ("stored_forecasts", "booking_events")
    ledgers = {
        f"{table.path}_files/{name}": FileLedger(spark, data_dir, name)
        for name in input_names
    }
    table.resume()
    if table.exists() and all(
        ledger.is_noted(path) for path, ledger in ledgers.items()
    ):
        return table
    incremental_dfs = [ledger.arrivals(path) for path, ledger in ledgers.items()]
    forecasts, events = (read_input(spark, data_dir, name) for name in input_names)
    with temporary_staging(spark):
        if table.exists() and all(df is not None for df in incremental_dfs):
            merge_into_history(
                table, forecasts, events, find_affected_slots(*incremental_dfs)
            )
        else:
            table.write(compute_lifetimes(stored_candidates(forecasts), events))
    for path, ledger in ledgers.items():
        ledger.note(path)
    return table


def forecast_lifetimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each stored forecast's validity interval, and whether a newer forecast or a booking change ended it.

    Writes ``forecast_history``, partitioned by week and site. Later runs recompute only slots affected by new files.
    """
    return refresh_history(spark, data_dir, out_dir).rows()


def request_store_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a point-in-time lookup of each request in the forecast store to find those that needed model scoring.

    Many ``withdrawn`` outcomes mean the store should be refreshed more often. Also updates ``forecast_history``.
    """
    return resolve_requests(
        read_input(spark, data_dir, "forecast_requests"),
        refresh_history(spark, data_dir, out_dir),
    )


def site_forecasts_as_of(
    spark: SparkSession,
    data_dir: str,
    site_id: int,
    day: date,
    as_of: datetime,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the forecasts for one site and date that were live at ``as_of``.

    Once ``forecast_history`` exists, this reads only one of its partitions.
    """
    day_start, day_end = (
        datetime.combine(day, bound) for bound in (time.min, time.max)
    )
    return get_live_as_of(
        refresh_history(spark, data_dir, out_dir).between(
            day_start, day_end, site_id=site_id
        ),
        as_of,
    )
