"""Open booking counts per site, slot and department, used as input for forecast requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lotcast.plans.bookings.changes import (
    CHANGE_ORDER,
    extract_booking_changes,
    booking_states,
    count_open_bookings,
    get_state_table,
)
from lotcast.schemas import BOOKING_COLUMNS
from lotcast.session import cached, generate_run_dir
from lotcast.sources.inputs import stream_input
from lotcast.sources.merges import upsert
from lotcast.sources.partitions import partition_by_bucket, by_week
from lotcast.sources.table import Table
from lotcast.streaming.batches import TableStream

_SLOT_KEYS = ("site_id", "slot_ts")


def get_open_counts_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the table of open bookings per site and slot, partitioned by week and site bucket to limit rewrites."""
    return Table(
        spark,
        f"{out_dir}/open_bookings",
        [by_week("slot_ts"), partition_by_bucket("site_id")],
        sort_by=_SLOT_KEYS,
    )


def compute_count_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the open count deltas from merging the ``incoming`` booking states into the ``existing`` ones."""
    before = existing.join(incoming, "booking_id", "left_semi")
    after = booking_states(before.unionByName(incoming))
    return count_open_bookings(
        after.withColumn("sign", lit(1)).unionByName(
            before.withColumn("sign", lit(-1))
        ),
        "sign",
    )


def _apply_count_deltas(counts: Table, deltas: DataFrame, batch_no: int) -> None:
    changes = deltas.filter(" OR ".join(f"{column} != 0" for column in BOOKING_COLUMNS))
    with cached(changes.withColumn("batch_no", lit(batch_no).cast("long"))) as changes:
        if affected_partitions := counts.partitions_of(changes):
            existing = counts.rows(affected_partitions)
            pending = changes.join(
                existing.filter(col("batch_no") == batch_no),
                list(_SLOT_KEYS),
                "left_anti",
            )
            sums = (
                expr(f"int(sum({column})) AS {column}") for column in BOOKING_COLUMNS
            )
            totals = (
                existing.unionByName(pending)
                .groupBy(*_SLOT_KEYS)
                .agg(*sums, F.max("batch_no").alias("batch_no"))
            )
            counts.replace(affected_partitions, totals.filter("bk_total > 0"))


def apply_booking_changes(
    counts: Table, states: Table, changes: DataFrame, batch_no: int
) -> None:
    """Apply a micro-batch to the counts and states tables, recounting only the bookings in the batch.

    Counts are written first and record the last batch to update them. If the job stops between the two writes, the
    replay is idempotent: slots with this batch number are skipped, and slots it emptied go negative and are dropped.
    """
    states.resume()
    with cached(booking_states(changes)) as incoming:
        if states.exists():
            _apply_count_deltas(
                counts,
                compute_count_deltas(
                    states.rows(states.partitions_of(incoming)), incoming
                ),
                batch_no,
            )
        else:
            counts.write(
                count_open_bookings(incoming).withColumn(
                    "batch_no", lit(batch_no).cast("long")
                )
            )
        upsert(states, incoming, ["booking_id"], CHANGE_ORDER)


def open_bookings(events: DataFrame, out_dir: str) -> TableStream:
    """Build a stream that maintains the open booking counts and the booking states they are aggregated from."""
    counts = get_open_counts_table(events.sparkSession, out_dir)
    states = get_state_table(events.sparkSession, f"{out_dir}/open_booking_states")
    return TableStream(
        extract_booking_changes(events),
        partial(apply_booking_changes, counts, states),
        counts,
    )


def open_bookings_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``open_bookings`` from the change feed. A slot is deleted when its last booking is closed."""
    job = open_bookings(
        stream_input(spark, data_dir, "booking_events"),
        out_dir or generate_run_dir(spark),
    )
    return job.run(every).drop("batch_no")
