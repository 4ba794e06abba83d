"""Measure the share of a slot's final bookings that is known at each lead time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, try_divide

from lotcast.functions.forecasts import MAX_HORIZON_HOURS
from lotcast.plans.bookings.changes import extract_booking_changes, build_open_intervals
from lotcast.sources.inputs import read_input

LEAD_DAYS = MAX_HORIZON_HOURS // 24


def compute_lead_coverage(events: DataFrame) -> DataFrame:
    """Count bookings open at the lead time, at slot start and at both, per site and ``lead_days``.

    Slots after the feed's last event aren't final and are excluded. The lead times at which a booking is open for a
    slot are encoded as a bitmask, and bookings are pre-aggregated by bitmask before the lead days are exploded.
    """

    def open_bit_sql(days: int) -> str:
        cutoff = f"slot_ts - INTERVAL '{24 * days}' HOUR"
        return f"if(changed_at <= {cutoff} AND (closed_at IS NULL OR {cutoff} < closed_at), {1 << days}, 0)"

    final_slots = build_open_intervals(extract_booking_changes(events)).filter(
        col("slot_ts") <= events.agg(F.max("event_at")).scalar()
    )
    open_mask = bit_or(expr(" | ".join(map(open_bit_sql, range(LEAD_DAYS + 1))))).alias(
        "open_days"
    )
    bookings = final_slots.groupBy("booking_id", "site_id", "slot_ts").agg(open_mask)
    counts_by_mask = bookings.groupBy("site_id", "open_days").count()
    is_early = "bit_get(open_days, lead_days)"
    is_final = "bit_get(open_days, 0)"
    return (
        counts_by_mask.withColumn(
            "lead_days", expr(f"explode(sequence(1, {LEAD_DAYS}))")
        )
        .filter(f"{is_early} + {is_final} > 0")
        .groupBy("site_id", "lead_days")
        .agg(
            expr(f"sum(count * {is_early}) AS early_count"),
            expr(f"sum(count * {is_final}) AS final_count"),
            expr(f"sum(count * {is_early} * {is_final}) AS kept_count"),
        )
        .withColumn("known_share", try_divide("kept_count", "final_count"))
    )


def booking_lead_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per site, the share of a slot's final bookings known one to ten days ahead.

    Forecasts use open bookings while the models are trained on final bookings, so a low share means underforecasting.
    """
    return compute_lead_coverage(read_input(spark, data_dir, "booking_events"))
