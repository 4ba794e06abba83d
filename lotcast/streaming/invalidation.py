"""Invalidation of forecasts made stale by booking changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lotcast.operators.joins import join_lookup
from lotcast.plans.bookings.changes import extract_booking_changes
from lotcast.plans.forecasts.candidates import FORECAST_SLOT
from lotcast.plans.forecasts.store import forecast_table
from lotcast.session import cached, generate_run_dir
from lotcast.sources.inputs import read_input, stream_input
from lotcast.sources.table import Table
from lotcast.streaming.batches import TableStream


def delete_stale_forecasts(table: Table, changes: DataFrame) -> None:
    """Delete forecasts issued before the latest change to their slot."""
    by_slot = changes.filter("slot_ts IS NOT NULL").groupBy(
        "site_id", col("slot_ts").alias("target_ts")
    )
    with cached(by_slot.agg(F.max("changed_at").alias("changed_at"))) as latest_changes:

        def flag_stale(partitions: list[str]) -> DataFrame:
            forecasts = join_lookup(
                table.rows(partitions), latest_changes, FORECAST_SLOT
            )
            return forecasts.withColumn(
                "is_outdated", expr("coalesce(issued_at < changed_at, false)")
            )

        if stale_partitions := table.partitions_of(
            flag_stale(table.partitions_of(latest_changes)).filter("is_outdated")
        ):
            table.replace(
                stale_partitions,
                flag_stale(stale_partitions)
                .filter("NOT is_outdated")
                .drop("changed_at", "is_outdated"),
            )


def stream_forecast_invalidations(events: DataFrame, table: Table) -> TableStream:
    """Build a stream that deletes stale forecasts from ``table`` as booking events arrive."""
    changes = extract_booking_changes(events).select("site_id", "slot_ts", "changed_at")
    return TableStream(
        changes, lambda batch, _batch_no: delete_stale_forecasts(table, batch), table
    )


def forecast_invalidation_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Delete forecasts as soon as a booking for their slot is created, cancelled, completed or marked as a no-show.

    Updates ``valid_forecasts``, which is initialized from the forecast store on the first run.
    """
    table = forecast_table(
        spark, f"{out_dir or generate_run_dir(spark)}/valid_forecasts"
    )
    table.resume()
    if not table.exists():
        table.write(read_input(spark, data_dir, "stored_forecasts"))
    return stream_forecast_invalidations(
        stream_input(spark, data_dir, "booking_events"), table
    ).run(every)
