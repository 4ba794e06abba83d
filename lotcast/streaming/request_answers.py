"""Scoring of forecast requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from lotcast.plans.serving.requests import with_answers
from lotcast.plans.training.horizons import Models, load_or_train_models
from lotcast.session import generate_run_dir
from lotcast.sources.inputs import stream_input
from lotcast.sources.partitions import by_week
from lotcast.sources.table import Table
from lotcast.streaming.batches import TableStream

ANSWER_COLUMNS = (
    "request_id",
    "site_id",
    "forecast_type",
    "status",
    "weekday_label",
    "predicted_cars",
)


def append_new_answers(table: Table, requests: DataFrame, models: Models) -> None:
    """Score the requests that are not yet in ``table`` and append the answers.

    A duplicate keeps the original ``received_at`` however late it arrives, so deduplication needs only that week's IDs.
    """
    new_requests = requests.distinct()
    if table.exists():
        new_requests = new_requests.join(
            table.read(table.partitions_of(requests)), "request_id", "left_anti"
        )
    table.append(
        with_answers(new_requests, models).select(*ANSWER_COLUMNS, "received_at")
    )


def stream_answers(requests: DataFrame, out_dir: str, models: Models) -> TableStream:
    """Build a stream that appends one answer per request, partitioned by the week of ``received_at``."""
    table = Table(
        requests.sparkSession, f"{out_dir}/streamed_answers", [by_week("received_at")]
    )
    return TableStream(
        requests,
        lambda batch, _batch_no: append_new_answers(table, batch, models),
        table,
    )


def request_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming request exactly once into ``streamed_answers``, using models loaded at startup.

    With ``every="30 minutes"``, the job processes the backlog and then triggers every half hour.
    """
    requests = stream_input(spark, data_dir, "forecast_requests")
    job = stream_answers(
        requests,
        out_dir or generate_run_dir(spark),
        load_or_train_models(spark, data_dir, model_dir),
    )
    return job.run(every).select(*ANSWER_COLUMNS)
