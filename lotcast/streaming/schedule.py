"""Recurring ten-day forecasts for every site."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotcast.plans.serving.scheduled import issue_forecasts, last_run_table
from lotcast.plans.training.horizons import Models, load_or_train_models
from lotcast.sources.inputs import stream_input
from lotcast.streaming.batches import HALF_HOURLY, TableStream
from lotcast.streaming.open_bookings import open_bookings


def stream_scheduled_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    models: Models,
    clock: Callable[[], datetime] = datetime.now,
    fill_gaps: bool = False,
) -> TableStream:
    """Build a stream that rereads the inputs and forecasts on each trigger, as of the site-local time from ``clock``.

    The rate source only acts as a timer: forecasts are due on schedule, whether or not new rows have arrived.
    The job maintains its own open booking counts under ``schedule``, so each run reads only new booking events.
    """
    table = last_run_table(spark, out_dir)
    counts_stream = open_bookings(
        stream_input(spark, data_dir, "booking_events"), f"{out_dir}/schedule"
    )

    def run_forecast(_batch: DataFrame, _batch_no: int) -> None:
        issue_forecasts(
            data_dir, out_dir, counts_stream.run(), models, clock(), fill_gaps
        )

    return TableStream(
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load(),
        run_forecast,
        table,
    )


def scheduled_forecast_loop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    model_dir: str | None = None,
    every: str = HALF_HOURLY,
    fill_gaps: bool = False,
) -> DataFrame:
    """Run the equivalent of ``scheduled_forecast_run`` now and every half hour by the system clock, until stopped.

    With ``fill_gaps``, each run is equivalent to ``gapless_forecast_run``.
    """
    models = load_or_train_models(spark, data_dir, model_dir)
    return stream_scheduled_forecasts(
        spark, data_dir, out_dir, models, fill_gaps=fill_gaps
    ).run(every)
