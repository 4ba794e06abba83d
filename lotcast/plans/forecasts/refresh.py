"""Detect stale forecasts and upsert newer ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, when

from lotcast.functions.clock import parse_timestamp
from lotcast.operators.joins import join_lookup
from lotcast.plans.bookings.changes import extract_booking_changes
from lotcast.plans.forecasts.candidates import (
    FORECAST_KEY,
    NEWEST_FORECAST,
    answer_candidates,
    stored_candidates,
)
from lotcast.plans.forecasts.store import forecast_table
from lotcast.plans.serving.requests import read_requests, request_status, with_answers
from lotcast.plans.training.horizons import coming_models
from lotcast.session import cached, generate_run_dir
from lotcast.sources.inputs import read_input
from lotcast.sources.merges import upsert
from lotcast.sources.table import Table


def find_stale_slots(forecasts: DataFrame, events: DataFrame) -> DataFrame:
    """Return slots changed since their last forecast, with change and booking counts and the earliest change time."""
    slot_key = ["site_id", "target_ts"]
    last_issued_df = forecasts.groupBy(*slot_key).agg(
        F.max("issued_at").alias("last_issued_at")
    )
    changes = (
        extract_booking_changes(events)
        .filter("slot_ts IS NOT NULL")
        .withColumnRenamed("slot_ts", "target_ts")
    )
    return (
        join_lookup(changes, last_issued_df, slot_key, "inner")
        .filter("changed_at > last_issued_at")
        .select(*slot_key, "last_issued_at", "booking_id", "event_id", "changed_at")
        .distinct()
        .groupBy(*slot_key, "last_issued_at")
        .agg(
            count("*").alias("change_count"),
            count_distinct("booking_id").alias("booking_count"),
            F.min("changed_at").alias("outdated_since"),
        )
    )


def forecast_refresh_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the slots to refresh next because booking changes have made their latest forecast stale."""
    return find_stale_slots(
        read_input(spark, data_dir, "stored_forecasts"),
        read_input(spark, data_dir, "booking_events"),
    )


def forecast_refresh_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the requests and upsert the results into the stored forecasts, keeping the latest per key.

    Writes ``current_forecasts``, seeded from the forecast store on the first run. Requests that cannot be scored or
    have no valid target time go to ``requests_set_aside`` with a rejection reason. Values are not clipped: a stored
    prediction that overflows BIGINT is ranked like any other, with a null ``predicted_cars``.
    """
    out_dir = out_dir or generate_run_dir(spark)
    requests = read_requests(spark, data_dir).withColumn(
        "target_ts", parse_timestamp("target_datetime")
    )
    table = forecast_table(spark, f"{out_dir}/current_forecasts")
    status = request_status("accepted")
    rejection_reason = when(status != "accepted", status).when(
        expr("target_ts IS NULL"), "no_target"
    )
    with coming_models(spark, data_dir, model_dir) as models, cached(
        requests.withColumn("reason", rejection_reason)
    ) as validated_df:
        if not table.exists():
            stored_df = stored_candidates(
                read_input(spark, data_dir, "stored_forecasts")
            )
            upsert(table, stored_df, FORECAST_KEY, NEWEST_FORECAST)
        Table(spark, f"{out_dir}/requests_set_aside").write(
            validated_df.filter("reason IS NOT NULL")
        )
        scored_df = with_answers(validated_df.filter("reason IS NULL"), models)
        upsert(table, answer_candidates(scored_df), FORECAST_KEY, NEWEST_FORECAST)
    return table.rows().drop("precedence")
