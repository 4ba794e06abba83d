"""Tests that the live store stays consistent across interleaved runs, withdrawals, interruptions and restarts."""

import random
from lotcast.streaming.refill import withdrawn_forecasts_stream
from tests.helpers import (
    DAY,
    parse_ts,
    deliver,
    collect_sorted_rows,
    stopping_before_publishing,
)

START = parse_ts("2025-10-20 09:00")


def test_forecast_files_are_ingested_exactly_once_across_restarts(
    spark, tmp_path, out_dir
):
    def load_forecasts(*site_ids):
        forecasts = [
            (site_id, site_id, START, "mid", START - DAY, 1.0) for site_id in site_ids
        ]
        return withdrawn_forecasts_stream(
            spark, deliver(tmp_path, stored_forecasts=forecasts), out_dir
        )

    deliver(
        tmp_path,
        booking_events=[
            (n, n, n, None, START, "cancelled", START, None) for n in (1, 3)
        ],
    )
    load_forecasts(1, 2)
    with stopping_before_publishing(f"{out_dir}/forecast_inbox_files/stored_forecasts"):
        load_forecasts(3)
    assert collect_sorted_rows(
        withdrawn_forecasts_stream(spark, str(tmp_path), out_dir).select("site_id")
    ) == [(1,), (3,)]
    inbox_df = spark.read.parquet(f"{out_dir}/forecast_inbox", recursiveFileLookup=True)
    assert collect_sorted_rows(inbox_df.select("site_id")) == [(1,), (2,), (3,)]
