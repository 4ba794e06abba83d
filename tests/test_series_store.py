"""Test that incremental series store refreshes limit their scans and match a full rebuild for any arrival order."""

import random
import re
from itertools import count
from pathlib import Path

import pytest

from lotcast.jobs import JOBS
from lotcast.plans.features.series_store import plan_week_refresh
from tests.helpers import (
    DAY,
    HOUR,
    assert_matches_sql_definition,
    parse_ts,
    deliver,
    list_files_by_partition,
    count_publications,
    collect_sorted_rows,
    stopping_before_publishing,
    written_plans,
)

MONDAY = parse_ts("2024-01-01")


def make_reading(kind, reading_id, station_id, ts, first_value, second_value):
    """Build a reading from two measure values. Air time codes hold an offset of up to 99 hours from an earlier day."""
    row = {"reading_id": reading_id, "station_id": station_id, "received_at": ts}
    if kind == "weather":
        return row | {
            "ts": ts,
            "temp_c": first_value,
            "wind_speed": second_value,
            "rainfall_mm": second_value,
        }
    base_day = ts - HOUR - reading_id % 4 * DAY
    hour_offset = (ts - parse_ts(f"{base_day:%Y-%m-%d}")) // HOUR
    return row | {
        "time_code": f"{base_day:%Y%m%d}{hour_offset:02d}",
        "pm10": -999 if first_value is None else first_value,
        "pm25": second_value,
    }


@pytest.fixture(params=["weather", "air"])
def kind(request):
    return request.param


@pytest.fixture
def load(spark, tmp_path, out_dir, kind):
    """Return a function that writes any new readings, refreshes the store and checks it against a full recompute."""

    def refresh_and_verify(readings=()):
        data_dir = deliver(
            tmp_path, **{f"{kind}_readings": readings} if readings else {}
        )
        slots_df = JOBS[f"{kind}_series_refresh"](spark, data_dir, out_dir)
        assert_matches_sql_definition(slots_df, f"{kind}_half_hourly", data_dir)

    return refresh_and_verify


def test_refresh_range_depends_on_affected_measures(spark):
    def make_weeks_df(rows):
        dated_rows = [
            (station_id, MONDAY + 7 * week * DAY, *flags)
            for station_id, week, *flags in rows
        ]
        return spark.createDataFrame(
            dated_rows,
            "station_id INT, week_start TIMESTAMP_NTZ, often BOOLEAN, rare BOOLEAN",
        )

    existing_df = make_weeks_df(
        (station_id, week, True, week in (0, 2, 8, 11))
        for station_id in (1, 2, 3, 4)
        for week in range(13)
    )
    incoming_df = make_weeks_df(
        [
            (1, 5, True, False),
            (2, 5, False, True),
            (3, 11, True, False),
            (5, 0, True, False),
        ]
    )
    refresh_plan = plan_week_refresh(
        existing_df, incoming_df, ["often", "rare"]
    ).collect()

    def get_flagged_weeks(flag_col, station_id):
        return sorted(
            (row.week_start - MONDAY).days // 7
            for row in refresh_plan
            if row.station_id == station_id and row[flag_col]
        )

    assert (get_flagged_weeks("is_stale", 1), get_flagged_weeks("is_needed", 1)) == (
        [4, 5, 6],
        [2, 3, 4, 5, 6, 7, 8],
    )
    assert (get_flagged_weeks("is_stale", 2), get_flagged_weeks("is_needed", 2)) == (
        [*range(2, 9)],
        [*range(10), 11],
    )
    assert (get_flagged_weeks("is_stale", 3), get_flagged_weeks("is_needed", 3)) == (
        [*range(8, 13)],
        [2, *range(7, 13)],
    )
    assert (get_flagged_weeks("is_needed", 4), get_flagged_weeks("is_needed", 5)) == (
        [],
        [0],
    )


def test_out_of_order_sparse_readings_and_corrections_match_full_rebuild(
    spark, tmp_path, out_dir, kind, load
):
    rng = random.Random(3)
    reading_ids = count()
    batches = [[], [], []]

    def sample_value(fill_rate):
        return rng.randrange(900) / 10 if rng.random() < fill_rate else None

    for station_id in range(40):
        fill_rates = rng.choices([0, 0.15, 0.5, 1], k=2)
        start_times = [parse_ts("2019-11-25"), parse_ts("2023-05-20")][
            : 1 + station_id % 2
        ]
        for _ in range(rng.choice([2, 6, 14])):
            ts = rng.choice(start_times) + rng.randrange(50 * 24) * HOUR
            for _ in range(rng.choice([1, 1, 3])):
                (batch,) = rng.choices(batches, [6, 1, 1])
                batch += [
                    make_reading(
                        kind,
                        next(reading_ids),
                        station_id,
                        ts,
                        *map(sample_value, fill_rates),
                    )
                ] * rng.choice([1, 2])
    load(batches[0])
    load(batches[1])
    with stopping_before_publishing(f"{out_dir}/{kind}_weeks"):
        load(batches[2])
    load()

    JOBS[f"{kind}_series_refresh"](spark, str(tmp_path), f"{out_dir}/anew")
    incremental_df, rebuilt_df = (
        spark.read.parquet(f"{base_dir}/{kind}_weeks")
        for base_dir in (out_dir, f"{out_dir}/anew")
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(rebuilt_df)


def test_nightly_refresh_scans_three_weeks_and_rewrites_one_month(
    tmp_path, out_dir, session_settings, kind, load
):
    session_settings({"spark.sql.maxMetadataStringLength": "1000"})
    readings = [
        make_reading(kind, day, 1, MONDAY + day * DAY, day, None) for day in range(108)
    ]
    store_name = f"{kind}_store"
    load(readings[:-1])
    files_before = list_files_by_partition(f"{out_dir}/{store_name}")
    with written_plans() as plans:
        load(readings[-1:])
    files_after = list_files_by_partition(f"{out_dir}/{store_name}")
    assert [
        partition
        for partition in files_after
        if files_after[partition] != files_before[partition]
    ] == ["month_start=2024-04-01"]

    scans = re.findall("FileScan parquet.*", "\n".join(plans))
    pushed_filter = {
        "weather": "GreaterThanOrEqual(ts,2024-04-01",
        "air": "GreaterThanOrEqual(time_code,20240327)",
    }[kind]
    assert [
        pushed_filter in scan
        for scan in scans
        if f"{kind}_readings" in scan and "0001.parquet" not in scan
    ] == [True]
    assert set(re.findall(rf"{store_name}/?([\w=-]*)\]", "".join(scans))) == {
        "month_start=2024-04-01"
    }

    load()
    assert (
        count_publications(f"{out_dir}/{store_name}")
        == count_publications(f"{out_dir}/{store_name}_files")
        == 2
    )
    Path(tmp_path, f"{kind}_readings.parquet/0000.parquet").unlink()
    load()
