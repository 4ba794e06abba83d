"""Tests that running totals of open bookings are computed only for slots with bookings."""

from unittest.mock import patch

from lotcast.plans.bookings import changes
from tests.helpers import HOUR, SLOT, parse_ts, make_df, collect_sorted_rows

NOW = parse_ts("2024-03-05 07:00")
BOOKED = parse_ts("2024-03-05 10:00")


def test_slots_without_bookings_get_zero_counts_and_skip_running_totals(spark):
    events = [
        (1, 1, 1, "eye", BOOKED, "created", NOW, None),
        (2, 1, 1, "eye", BOOKED, "cancelled", NOW + HOUR, None),
    ]
    slots = [
        (1, BOOKED + slot_offset * SLOT, NOW + run_offset * SLOT)
        for slot_offset in range(4)
        for run_offset in range(-1, 3)
    ]
    slots_df = make_df(
        spark, "site_id BIGINT, target_ts TIMESTAMP_NTZ, as_of TIMESTAMP_NTZ", slots
    )
    with patch.object(
        changes, "with_running_totals", wraps=changes.with_running_totals
    ) as running_totals_spy:
        counts_df = changes.with_open_counts(
            slots_df,
            changes.extract_booking_changes(make_df(spark, "booking_events", events)),
        )
    expected = [
        (*slot, int(slot[1] == BOOKED and NOW <= slot[2] < NOW + HOUR), 0)
        for slot in slots
    ]
    assert collect_sorted_rows(
        counts_df.select(*slots_df.columns, "bk_eye", "bk_dental")
    ) == collect_sorted_rows(expected)
    assert collect_sorted_rows(
        running_totals_spy.call_args.args[0].select("target_ts").distinct()
    ) == [(BOOKED,)]
