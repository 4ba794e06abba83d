"""Test that streaming output is unaffected by batch boundaries, duplicate input and restarts."""

import os
import random
from itertools import repeat
from pathlib import Path

import pytest
from lotcast.jobs import JOBS
from lotcast.sources.inputs import stream_input
from lotcast.sources.partitions import NUM_KEY_BUCKETS
from lotcast.sources.table import Table
from lotcast.streaming.request_answers import stream_answers
from lotcast.streaming.weather_files import weather_files_stream
from tests import brute_force
from tests.helpers import (
    SLOT,
    assert_matches_sql_definition,
    assert_rows_equal,
    parse_ts,
    deliver,
    read_input_rows,
    count_publications,
    collect_sorted_rows,
    stopping_before_publishing,
)


def replay(spark, run_job, source_name, rows, source_dir, crash_table_path):
    """Write shuffled rows in three overlapping batches and call ``run_job`` after each, crashing the second run."""
    rows = random.Random(1).sample(rows, len(rows))
    third = len(rows) // 3
    run_job(deliver(source_dir, **{source_name: rows[:third]}))
    deliver(source_dir, **{source_name: rows[third // 2 : 2 * third]})
    with stopping_before_publishing(crash_table_path):
        run_job(str(source_dir))
    return run_job(deliver(source_dir, **{source_name: rows[2 * third :] + rows[:5]}))


def wait_until(query, condition):
    """Wait up to two minutes for ``condition`` to hold, then stop the streaming query."""
    try:
        assert any(condition() or query.awaitTermination(1) for _ in range(120))
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job", "feed", "interrupted"),
    [
        ("air_current_grade_stream", "air_readings", "current_air"),
        ("open_bookings_stream", "booking_events", "open_bookings"),
        ("open_bookings_stream", "booking_events", "open_booking_states"),
        ("forecast_invalidation_stream", "booking_events", "valid_forecasts"),
    ],
)
def test_output_is_independent_of_batching_and_restarts(
    spark, awkward_dir, tmp_path, out_dir, job, feed, interrupted
):
    def run_job(source_dir):
        return JOBS[job](spark, source_dir, out_dir)

    deliver(tmp_path, stored_forecasts=read_input_rows(awkward_dir, "stored_forecasts"))
    result_df = replay(
        spark,
        run_job,
        feed,
        read_input_rows(awkward_dir, feed),
        tmp_path,
        f"{out_dir}/{interrupted}",
    )
    assert_matches_sql_definition(result_df, job, awkward_dir)


def test_weather_files_stream_is_order_independent_and_skips_processed_files(
    spark, awkward_dir, tmp_path, out_dir
):
    def run_job(source_dir):
        return weather_files_stream(spark, source_dir, out_dir)

    files = read_input_rows(awkward_dir, "landed_files")
    table = Table(spark, f"{out_dir}/weather_landed")
    result_df = replay(spark, run_job, "landed_files", files, tmp_path, table.path)
    assert_rows_equal(result_df, brute_force.get_latest_weather_records(files))

    publications_before = count_publications(table.path)
    run_job(str(tmp_path))
    assert count_publications(table.path) == publications_before


def test_half_hourly_stream_triggers_first_batch_immediately(
    spark, awkward_dir, out_dir, models
):
    job = stream_answers(
        stream_input(spark, awkward_dir, "forecast_requests"), out_dir, models
    )
    wait_until(job.start(), job.table.exists)
    assert job.table.read().count() == 300


def test_micro_batch_rewrites_only_partitions_with_deletes(spark, tmp_path, out_dir):
    slot_ts = parse_ts("2025-10-30 10:00")
    issued_at = parse_ts("2025-10-29 12:00")
    deliver(
        tmp_path,
        stored_forecasts=[
            (site_id, site_id, slot_ts, "short", issued_at, 1.0)
            for site_id in range(80)
        ],
    )
    table = Table(spark, f"{out_dir}/valid_forecasts")
    snapshots = []
    for event_id, changed_at in enumerate([issued_at, issued_at + SLOT]):
        data_dir = deliver(
            tmp_path,
            booking_events=[
                (event_id, 1, 7, None, slot_ts, "created", changed_at, None)
            ],
        )
        remaining_count = JOBS["forecast_invalidation_stream"](
            spark, data_dir, out_dir
        ).count()
        snapshots.append(
            (
                remaining_count,
                count_publications(table.path),
                set(Path(table.path).rglob("*.parquet")),
            )
        )
    assert [snapshot[:2] for snapshot in snapshots] == [(80, 1), (79, 2)]
    assert len(snapshots[0][2] & snapshots[1][2]) == NUM_KEY_BUCKETS - 1


def test_empty_source_directory_produces_empty_table(spark, tmp_path):
    (tmp_path / "booking_events.parquet").mkdir()
    assert collect_sorted_rows(JOBS["open_bookings_stream"](spark, str(tmp_path))) == []
