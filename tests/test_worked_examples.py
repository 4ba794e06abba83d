"""End-to-end job tests on small inputs with hand-computed expected results."""

import json
from datetime import date

import pytest

from lotcast.jobs import JOBS
from tests.helpers import HOUR, SLOT, parse_ts, deliver, collect_sorted_rows

NEW_YEARS_EVE = parse_ts("2019-12-31 22:00")
AFTER_BREAK = parse_ts("2023-06-01 00:00")


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, deliver(tmp_path, **tables))


def test_weather_ends_at_last_reading_and_correction_overwrites_with_nulls(run):
    readings = [
        (1, 1, NEW_YEARS_EVE, 0.2, 9.0, 1.0, 50, None, AFTER_BREAK),
        (2, 1, NEW_YEARS_EVE + HOUR, 0.3, 1.0, 2.0, 51, None, AFTER_BREAK),
        (3, 1, NEW_YEARS_EVE, 0.2, None, None, 50, None, AFTER_BREAK),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            run("weather_half_hourly", weather_readings=readings)
        )
    ] == [
        (NEW_YEARS_EVE, 0.2, 0.0, 2.0, 50, 0.0),
        (NEW_YEARS_EVE + SLOT, 0.2, 0.5, 2.0, 50, 0.0),
        (NEW_YEARS_EVE + HOUR, 0.3, 1.0, 2.0, 51, 0.0),
    ]


def test_air_quality_is_graded_before_rounding(run):
    readings = [
        (1, 1, "", "2024010101", 30.0, -999, AFTER_BREAK),
        (2, 1, "", "2024010102.0", 30.1, -1, AFTER_BREAK),
    ]
    slots = collect_sorted_rows(run("air_half_hourly", air_readings=readings))
    assert [row[2:] for row in slots] == [
        (30.0, -1, 0, 0),
        (30.0, -1, 1, 0),
        (30.1, -1, 1, 0),
    ]


def test_forecast_is_invalidated_only_by_later_booking_change(run):
    slot = parse_ts("2025-10-30 10:00")
    changed_at = parse_ts("2025-10-29 12:00")
    forecasts = [(n, 1, slot, "short", changed_at + n * HOUR, None) for n in (-1, 0, 1)]
    events = [
        (1, 1, 1, None, slot, "no_show", changed_at, None),
        (2, 1, 1, None, slot, "reminder", slot, None),
    ]
    remaining_df = run(
        "forecast_invalidation_stream",
        stored_forecasts=forecasts,
        booking_events=events,
    )
    assert collect_sorted_rows(remaining_df) == forecasts[1:]
