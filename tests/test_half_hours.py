"""Tests that the minute feature lets models distinguish the two half-hour slots of an hour."""

from dataclasses import replace

import pytest
from lotcast.plans.training.holdout import half_hour_holdout
from tests.helpers import (
    DAY,
    SLOT,
    parse_ts,
    deliver,
    read_input_rows,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def rush_dir(awkward_dir, tmp_path_factory):
    """Write 100 otherwise identical days of history for a site with 10 vehicles at 08:00 and 110 at 08:30."""
    base_row = read_input_rows(awkward_dir, "slot_history")[0]
    start_ts = parse_ts("2024-01-01 08:00")
    slots = [
        {"ts": start_ts + n // 2 * DAY + n % 2 * SLOT, "parked": (10, 110)[n % 2]}
        for n in range(200)
    ]
    return deliver(
        tmp_path_factory.mktemp("rush"),
        slot_history=[base_row | slot for slot in slots],
    )


def test_minute_feature_is_required_to_predict_intra_hour_peak(
    spark, rush_dir, small_forest
):
    report_df = half_hour_holdout(spark, rush_dir, small_forest)
    by_hour, by_half_hour = collect_sorted_rows(
        report_df.select("by_half_hour", "test_rows", "mae", "input_count")
    )
    assert by_hour[:3] == (False, 40, pytest.approx(50)) and by_half_hour == (
        True,
        40,
        0,
        by_hour[3] + 1,
    )
