"""Tests for the forecast store's history and the underlying as-of join."""

import random
import re
from datetime import date, timedelta
from pathlib import Path

import pytest

from lotcast.operators.as_of import join_as_of
from lotcast.plans.forecasts.lifetimes import (
    forecast_lifetimes,
    request_store_answers,
    site_forecasts_as_of,
)
from tests.helpers import (
    assert_matches_sql_definition,
    assert_rows_equal,
    parse_ts,
    deliver,
    list_files_by_partition,
    make_df,
    read_input_rows,
    count_publications,
    collect_sorted_rows,
    stopping_before_publishing,
    written_plans,
)

TARGET_SLOT = parse_ts("2025-10-27 09:00")


def ts_at_hour(hour):
    return parse_ts("2025-10-24") + timedelta(hours=hour)


def make_booking_event(event_id, hour, event_type="created"):
    return (
        event_id,
        event_id,
        1,
        "eye",
        TARGET_SLOT,
        event_type,
        ts_at_hour(hour),
        None,
    )


def make_request(request_id, hour, forecast_type="short"):
    request = {
        "request_id": request_id,
        "site_id": 1,
        "forecast_type": forecast_type,
        "target_datetime": "2025-10-27 09:00",
    }
    return request | {"received_at": ts_at_hour(hour)}


@pytest.fixture
def one_slot(tmp_path):
    """Write one slot's inputs: forecasts at hours 1 (two), 2, 3 (failed), 6 and 8; booking changes at 4, 5 and 8."""
    forecasts = [(1, 10.0), (1, 11.9), (2, 20.0), (3, None), (6, 60.0), (8, 80.0)]
    return deliver(
        tmp_path,
        stored_forecasts=[
            (n, 1, TARGET_SLOT, "short", ts_at_hour(hour), cars)
            for n, (hour, cars) in enumerate(forecasts)
        ],
        booking_events=[
            make_booking_event(1, 4),
            make_booking_event(1, 4),
            make_booking_event(2, 5),
            make_booking_event(3, 7, "viewed"),
            make_booking_event(4, 8),
        ],
        forecast_requests=[
            *(make_request(hour, hour) for hour in (0, 1, 3, 3, 4, 6, 8)),
            make_request(9, 9, "SHORT"),
        ],
    )


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(0)
    keys = [1] * 6 + [2, 3, None]
    times = [None, *(ts_at_hour(rng.randrange(200) / 4) for _ in range(60))]
    events = [
        (rng.choice(keys), rng.choice(times), rng.choice([None, *range(9)]))
        for _ in range(80)
    ]
    rows = [(rng.choice([*keys, 4]), rng.choice(times)) for _ in range(300)]

    def find_adjacent_values(key, as_of):
        key_events = [
            (ts, value)
            for event_key, ts, value in events
            if event_key == key and None not in (key, as_of, ts, value)
        ]
        previous_event = max(
            (event for event in key_events if event[0] <= as_of), default=(None, None)
        )
        next_event = min(
            (event for event in key_events if event[0] > as_of),
            key=lambda e: (e[0], -e[1]),
            default=(None, None),
        )
        return previous_event[1], next_event[1]

    requests_df = make_df(spark, "site_id BIGINT, asked_at TIMESTAMP_NTZ", rows)
    events_df = make_df(spark, "site_id BIGINT, ts TIMESTAMP_NTZ, cars INT", events)
    joined_df = join_as_of(requests_df, "asked_at", events_df, ["site_id"], "cars")
    assert_rows_equal(joined_df, [(*row, *find_adjacent_values(*row)) for row in rows])


def test_single_slot_history_matches_hand_computed_values(
    spark, tmp_path, one_slot, out_dir
):
    def collect_history():
        columns = (
            "hour(issued_at)",
            "predicted_cars",
            "hour(live_until)",
            "ended_by",
            "hour(replaced_at)",
        )
        return collect_sorted_rows(
            forecast_lifetimes(spark, one_slot, out_dir).selectExpr(*columns)
        )

    closed_rows = [
        (1, 11, 2, "replaced", 2),
        (2, 20, 4, "withdrawn", 6),
        (6, 60, 8, "replaced", 8),
    ]
    assert collect_history() == [*closed_rows, (8, 80, None, None, None)]
    responses_df = request_store_answers(spark, one_slot, out_dir)
    assert collect_sorted_rows(
        responses_df.selectExpr(
            "request_id", "outcome", "hour(withdrawn_at)", "predicted_cars"
        )
    ) == [
        (0, "not_forecast", None, None),
        (1, "live", None, 11),
        (3, "live", None, 20),
        (4, "withdrawn", 4, None),
        (6, "live", None, 60),
        (8, "live", None, 80),
        (9, "unplaced", None, None),
    ]
    assert count_publications(f"{out_dir}/forecast_history") == 1

    deliver(tmp_path, booking_events=[make_booking_event(5, 10, "cancelled")])
    assert collect_history() == [*closed_rows, (8, 80, 10, "withdrawn", None)]


def test_out_of_order_and_interrupted_loads_match_full_recompute(
    spark, tiny_dir, tmp_path, out_dir
):
    tables = {
        name: read_input_rows(tiny_dir, name)
        for name in ("stored_forecasts", "booking_events")
    }

    def load_batch(batch_index):
        data_dir = deliver(
            tmp_path, **{name: rows[batch_index::3] for name, rows in tables.items()}
        )
        return forecast_lifetimes(spark, data_dir, out_dir)

    load_batch(0)
    with stopping_before_publishing(f"{out_dir}/forecast_history_files/booking_events"):
        load_batch(1)
    assert_matches_sql_definition(load_batch(2), "forecast_lifetimes", tiny_dir)


def test_late_event_scans_one_day_and_rewrites_one_partition(
    spark, tmp_path, one_slot, out_dir, session_settings
):
    session_settings({"spark.sql.maxMetadataStringLength": "1000"})
    deliver(
        tmp_path,
        stored_forecasts=[
            (100, 1, TARGET_SLOT - timedelta(weeks=1), "mid", ts_at_hour(0), 5.0)
        ],
    )
    forecast_lifetimes(spark, one_slot, out_dir)
    files_before = list_files_by_partition(f"{out_dir}/forecast_history")
    with written_plans() as plans:
        history_df = forecast_lifetimes(
            spark,
            deliver(tmp_path, booking_events=[make_booking_event(5, 1.5)]),
            out_dir,
        )
    assert_matches_sql_definition(history_df, "forecast_lifetimes", one_slot)
    files_after = list_files_by_partition(f"{out_dir}/forecast_history")
    assert [
        partition.split("/")[0]
        for partition in files_after
        if files_after[partition] != files_before[partition]
    ] == ["week_start=2025-10-27"]
    table_scans = re.findall(
        r"FileScan parquet.*(?:stored_forecasts|booking_events)\.parquet\].*",
        "\n".join(plans),
    )
    assert table_scans and all(
        re.search(r"GreaterThanOrEqual\(\w+_ts,2025-10-27", scan)
        for scan in table_scans
    )

    Path(one_slot, "booking_events.parquet/0000.parquet").unlink()
    assert_matches_sql_definition(
        forecast_lifetimes(spark, one_slot, out_dir), "forecast_lifetimes", one_slot
    )


def test_site_and_date_lookup_reads_one_partition(spark, tmp_path, one_slot, out_dir):
    other_slots = [
        (site_id, TARGET_SLOT - timedelta(weeks=week))
        for site_id in range(2, 12)
        for week in (0, 1)
    ]
    deliver(
        tmp_path,
        stored_forecasts=[
            (n, *slot, "mid", ts_at_hour(0), 5.0)
            for n, slot in enumerate(other_slots, 100)
        ],
    )
    forecast_lifetimes(spark, one_slot, out_dir)
    target_row = (
        spark.read.parquet(f"{out_dir}/forecast_history").filter("site_id = 1").first()
    )
    for file in Path(out_dir, "forecast_history").rglob("*.parquet"):
        if (
            f"week_start={target_row.week_start}/site_id_bucket={target_row.site_id_bucket}/"
            not in str(file)
        ):
            file.write_bytes(b"corrupted by the test, so that reading it would fail")
    result_df = site_forecasts_as_of(
        spark, one_slot, 1, date(2025, 10, 27), ts_at_hour(3), out_dir
    )
    assert collect_sorted_rows(result_df) == [
        (1, TARGET_SLOT, "short", ts_at_hour(2), "stored", 2, 20)
    ]


def test_empty_tables(spark, tmp_path):
    data_dir = deliver(
        tmp_path,
        stored_forecasts=[],
        booking_events=[],
        forecast_requests=[make_request(1, 1)],
    )
    assert collect_sorted_rows(
        request_store_answers(spark, data_dir).select("outcome")
    ) == [("not_forecast",)]
