"""Incremental reforecasting of slots whose live forecasts were invalidated by booking changes.

A scheduled run covers every slot, but only every half hour. Between runs, slots with booking activity have no
forecast, and those are the ones users look at. A refill covers only these few slots, so it can run every minute.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lotcast.functions.clock import to_timestamp_literal
from lotcast.functions.forecasts import MAX_HORIZON_HOURS
from lotcast.plans.bookings.snapshots import open_bookings_at
from lotcast.plans.forecasts.candidates import (
    FORECAST_KEY,
    FORECAST_SLOT,
    run_candidates,
    stored_candidates,
)
from lotcast.plans.forecasts.store import ForecastInbox, forecast_table
from lotcast.plans.serving.outlook import within_reach
from lotcast.plans.serving.scheduled import forecast_at
from lotcast.plans.training.horizons import Models, coming_models
from lotcast.session import generate_run_dir, staged, temporary_staging
from lotcast.sources.inputs import stream_input
from lotcast.sources.table import Table
from lotcast.streaming.live_forecasts import hand_in, live_forecasts, withdrawn_table


def find_slots_to_refill(
    spark: SparkSession, out_dir: str, as_of: datetime
) -> DataFrame:
    """Return upcoming slots with an invalidated forecast and no live one for the horizon that applies at ``as_of``.

    Slots that change again after ``as_of`` are excluded, since a new forecast would be invalidated immediately. Only
    the partitions for the next ten days are read.
    """
    time_range = (as_of, as_of + timedelta(hours=MAX_HORIZON_HOURS))
    as_of_literal = to_timestamp_literal(as_of)
    invalidated = (
        withdrawn_table(spark, out_dir)
        .between(*time_range)
        .filter(f"changed_at <= {as_of_literal}")
    )
    targets = within_reach(
        invalidated.selectExpr(*FORECAST_SLOT, f"{as_of_literal} AS as_of").distinct()
    )
    live = forecast_table(spark, f"{out_dir}/live_forecasts").between(*time_range)
    return targets.join(live, list(FORECAST_KEY), "left_anti")


def refill_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str, models: Models, as_of: datetime
) -> DataFrame:
    """Forecast the slots from :func:`find_slots_to_refill`, writing to ``refill_run`` and the live store's inbox.

    This does not write to the store itself, so it is safe to call while the store's stream is running.
    """
    with temporary_staging(spark):
        targets = staged(find_slots_to_refill(spark, out_dir, as_of))
        slots = targets.selectExpr("site_id", "target_ts AS slot_ts")
        bookings = staged(open_bookings_at(spark, data_dir, out_dir, as_of, slots))
        forecasts = forecast_at(targets, bookings, data_dir, out_dir, models, as_of)
        published_forecasts = Table(spark, f"{out_dir}/refill_run").write(forecasts)
    ForecastInbox(spark, out_dir).deliver(run_candidates(published_forecasts))
    return published_forecasts


def withdrawn_forecasts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the live store from the stored forecasts and its inbox, without a model, and list invalidated forecasts.

    Returns the latest forecast per site, slot and horizon if a booking change made it stale, with that change's time.
    """
    out_dir = out_dir or generate_run_dir(spark)
    hand_in(
        ForecastInbox(spark, out_dir), data_dir, "stored_forecasts", stored_candidates
    )
    live_forecasts(stream_input(spark, data_dir, "booking_events"), out_dir).run(every)
    return withdrawn_table(spark, out_dir).rows()


def withdrawn_slot_refill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    as_of: datetime = datetime(2025, 11, 1),
) -> DataFrame:
    """Update the live store, reforecast its invalidated upcoming slots, and merge the results back in.

    Returns the new forecasts, which match ``scheduled_forecast_run`` at ``as_of``. This job must be the store's only
    writer, so run it instead of ``live_forecast_store``, never concurrently with it.
    """
    out_dir = out_dir or generate_run_dir(spark)
    with coming_models(spark, data_dir, model_dir) as models:
        withdrawn_forecasts_stream(spark, data_dir, out_dir)
        forecasts = refill_forecasts(spark, data_dir, out_dir, models, as_of)
    withdrawn_forecasts_stream(spark, data_dir, out_dir)
    return forecasts
