"""Tests that the weather sync returns the latest records from the files currently in the landing directory."""

import os

import pytest

from lotcast.plans.weather.sync import weather_files_sync
from lotcast.sources.folder_tree import RANGE_BYTES_SETTING
from lotcast.sources.table import Table
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    parse_ts,
    list_files_by_partition,
    read_input_rows,
    collect_sorted_rows,
)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a synthetic CSV of (hour, temperature) readings to the landing directory.

    The file's modification time is set to noon on the given day of March 2024.
    """

    def write_export(name, day, *readings):
        path = tmp_path / "weather" / f"weather_{name}.csv"
        mtime = parse_ts(f"2024-03-{day:02d} 12:00").timestamp()
        path.parent.mkdir(exist_ok=True)
        lines = (f"108,2024-01-01 {hour:02d}:00,{temp}\n" for hour, temp in readings)
        path.write_text(
            "지점,일시,기온(°C)\n" + "".join(lines) if readings else "", "cp949"
        )
        os.utime(path, (mtime, mtime))
        return path

    return write_export


def test_initial_sync_returns_latest_records(spark, data_dir):
    expected = brute_force.get_latest_weather_records(
        read_input_rows(data_dir, "landed_files")
    )
    assert_rows_equal(weather_files_sync(spark, data_dir), expected)


def test_falls_back_to_previous_record_when_latest_is_removed(
    spark, tmp_path, out_dir, land, session_settings
):
    def sync():
        return collect_sorted_rows(
            weather_files_sync(spark, str(tmp_path), out_dir).selectExpr(
                "hour(ts)", "temp_c"
            )
        )

    session_settings({RANGE_BYTES_SETTING: "40"})
    land("first", 1, (1, 9), (2, 1), (3, 1), (1, 1)), land(
        "again", 2, (2, 2), (4, 2)
    ), land("empty", 2)
    file_to_delete = land("gone", 3, (3, 3), (5, 3))
    assert sync() == [(1, 1), (2, 2), (3, 3), (4, 2), (5, 3)]
    first_day_files = list_files_by_partition(f"{out_dir}/weather_lines")[
        "day_start=2024-03-01"
    ]

    # The first file keeps its mtime and size, so it counts as unchanged. Its new values would expose a re-read.
    land("first", 1, (1, 7), (2, 7), (3, 7), (1, 7)), land(
        "again", 4, (4, 4)
    ), file_to_delete.unlink()
    assert sync() == [(1, 1), (2, 1), (3, 1), (4, 4)]
    assert (
        list_files_by_partition(f"{out_dir}/weather_lines")["day_start=2024-03-01"]
        == first_day_files
    )
    skipped_df = Table(spark, f"{out_dir}/weather_skipped_files").read()
    assert collect_sorted_rows(skipped_df) == [
        ("weather/weather_empty.csv", "unreadable")
    ]
