"""Process the booking change feed and derive the state of each booking."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lotcast.functions.clock import to_timestamp_literal
from lotcast.functions.sql_text import isin_sql
from lotcast.operators.joins import join_lookup
from lotcast.operators.latest import get_latest_records
from lotcast.operators.series import with_next_time, with_running_totals
from lotcast.schemas import DEPARTMENTS
from lotcast.session import generate_run_dir, staged
from lotcast.sources.inputs import read_input
from lotcast.sources.merges import upsert
from lotcast.sources.partitions import PartitionColumn
from lotcast.sources.table import Table

CHANGE_TYPES = ("created", "cancelled", "force_cancelled", "completed", "no_show")
CHANGE_ORDER = ("changed_at", "event_id")

# Bookings created around the same time have nearby ids, so a batch touches few partitions of the state table. Id
# ranges are taken modulo the partition count, which bounds the number of partitions for any ids.
BOOKINGS_PER_ID_RANGE = 1_000_000
STATE_PARTITIONS = 1_024

IS_OPEN = f"status = 'created' AND slot_ts IS NOT NULL AND {isin_sql('department', DEPARTMENTS)}"


def extract_booking_changes(events: DataFrame) -> DataFrame:
    """Filter to booking change events and map each to its resulting state."""
    return events.filter(isin_sql("event_type", CHANGE_TYPES)).selectExpr(
        "booking_id",
        "site_id",
        "department",
        "slot_ts",
        "event_type AS status",
        "event_at AS changed_at",
        "event_id",
    )


def read_changes_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Read booking changes at or before ``as_of``. The filter is pushed down to the scan."""
    return extract_booking_changes(
        read_input(spark, data_dir, "booking_events")
    ).filter(f"changed_at <= {to_timestamp_literal(as_of)}")


def booking_states(changes: DataFrame) -> DataFrame:
    """Return the latest change for each booking. Any status transition is allowed."""
    return get_latest_records(changes, ["booking_id"], CHANGE_ORDER)


def count_open_bookings(states: DataFrame, weight: str = "1") -> DataFrame:
    """Count open bookings per site and slot, by known department and in total, weighting each row by ``weight``."""
    return (
        states.filter(IS_OPEN)
        .groupBy("site_id", "slot_ts")
        .agg(
            *(
                expr(f"int(sum(if(department = '{name}', {weight}, 0))) AS bk_{name}")
                for name in DEPARTMENTS
            ),
            expr(f"int(sum({weight})) AS bk_total"),
        )
    )


def build_open_intervals(changes: DataFrame) -> DataFrame:
    """Build the ``[changed_at, closed_at)`` intervals in which each booking is open. A null end is unbounded."""
    deduplicated = get_latest_records(
        changes, ["booking_id", "changed_at"], ["event_id"]
    )
    return with_next_time(
        deduplicated, ["booking_id"], "changed_at", "closed_at"
    ).filter(IS_OPEN)


def with_open_counts(queries: DataFrame, changes: DataFrame) -> DataFrame:
    """Add point-in-time open booking counts per department to rows of ``site_id``, ``target_ts`` and ``as_of``.

    Opening a booking emits a +1 delta, and its next change a -1. Deltas and query rows are unioned into one timeline
    per slot for a running total, so the cost scales with the sum of their row counts rather than the product. Most
    far-future slots have no bookings yet and skip the running total.
    """
    deltas = build_open_intervals(changes).selectExpr(
        "site_id",
        "slot_ts AS target_ts",
        "department",
        "stack(2, changed_at, 1, closed_at, -1) AS (as_of, step)",
    )
    deltas = staged(deltas.filter("as_of IS NOT NULL"))
    slot_key = ["site_id", "target_ts"]
    booked_slots = (
        deltas.select(*slot_key).distinct().withColumn("_is_booked", lit(True))
    )
    flagged = staged(
        join_lookup(
            queries.filter("site_id IS NOT NULL AND target_ts IS NOT NULL"),
            booked_slots,
            slot_key,
        )
    )
    timeline = (
        flagged.filter("_is_booked")
        .drop("_is_booked")
        .unionByName(deltas, allowMissingColumns=True)
    )
    delta_exprs = {name: f"if(department = '{name}', step, 0)" for name in DEPARTMENTS}
    epoch_day = expr("coalesce(unix_date(to_date(as_of)), 0)")
    running_totals = with_running_totals(
        timeline, slot_key, delta_exprs, "as_of, step NULLS LAST", epoch_day
    )
    count_exprs = (f"int({name}_so_far) AS bk_{name}" for name in DEPARTMENTS)
    unbooked = flagged.filter("_is_booked IS NULL").selectExpr(
        *queries.columns, *["0"] * len(DEPARTMENTS)
    )
    return (
        running_totals.filter("step IS NULL")
        .selectExpr(*queries.columns, *count_exprs)
        .union(unbooked)
    )


def get_state_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores :func:`booking_states`, partitioned by booking id range."""
    id_range = f"pmod({{}} DIV {BOOKINGS_PER_ID_RANGE}, {STATE_PARTITIONS})"
    return Table(
        spark,
        path,
        [PartitionColumn("id_range", "booking_id", id_range)],
        sort_by=["booking_id"],
    )


def merge_booking_events(table: Table, events: DataFrame) -> None:
    """Upsert a batch of events into the state table. An older change never overwrites a newer one."""
    upsert(table, extract_booking_changes(events), ["booking_id"], CHANGE_ORDER)


def booking_state_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into ``booking_states``, which holds the current state of every booking.

    The first run loads the feed's complete days and then merges its last day. Later runs merge the batch in
    ``data_dir``; batches may overlap and arrive out of order.
    """
    out_dir = out_dir or generate_run_dir(spark)
    table = get_state_table(spark, f"{out_dir}/booking_states")
    events = read_input(spark, data_dir, "booking_events")
    last_day = (
        None
        if table.exists()
        else events.agg(expr("string(to_date(max(event_at)))")).first()[0]
    )
    if last_day:
        merge_booking_events(
            table, events.filter(f"event_at < TIMESTAMP_NTZ '{last_day}'")
        )
        events = events.filter(f"event_at >= TIMESTAMP_NTZ '{last_day}'")
    merge_booking_events(table, events)
    return table.rows()


def no_show_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed no-show rate per site and department, to validate the rate the demand rules assume."""
    return (
        booking_states(
            extract_booking_changes(read_input(spark, data_dir, "booking_events")).drop(
                "slot_ts"
            )
        )
        .groupBy("site_id", expr("coalesce(department, '')").alias("department"))
        .agg(
            expr("count_if(status = 'created') AS open_count"),
            expr(
                "count_if(status IN ('cancelled', 'force_cancelled')) AS cancelled_count"
            ),
            expr("count_if(status = 'completed') AS completed_count"),
            expr("count_if(status = 'no_show') AS no_show_count"),
        )
        .withColumn(
            "no_show_rate",
            expr("try_divide(no_show_count, completed_count + no_show_count)"),
        )
    )
