"""Tests for site-specific booking rules and booking coverage by lead time."""

import random
from datetime import date

import pytest

from lotcast.errors import LotcastError
from lotcast.operators.series import with_next_time
from lotcast.plans.bookings.lead_coverage import compute_lead_coverage
from lotcast.plans.bookings.site_rules import validate_rules, site_rule_bookings
from lotcast.schemas import DEPARTMENT_COLUMNS
from tests.helpers import (
    DAY,
    HOUR,
    assert_matches_sql_definition,
    parse_ts,
    deliver,
    make_df,
    read_input_rows,
    collect_sorted_rows,
    written_plans,
)

BASE_RULE = {"site_id": 1, "rule_no": 1, "kind": "time", "factor": 0.5}


def test_applies_site_specific_hours_in_single_run(spark, tmp_path):
    sunday = date(2024, 1, 7)
    monday = date(2024, 1, 8)
    rules = [
        BASE_RULE | {"factor": 0},
        BASE_RULE | {"rule_no": 2, "first_time": "23:30", "last_time": "00:00"},
        BASE_RULE
        | {
            "kind": "season",
            "factor": 2,
            "first_month": 12,
            "last_month": 2,
            "department": "bk_eye",
        },
        BASE_RULE | {"site_id": 2, "factor": 0, "first_time": "09:30"},
        BASE_RULE | {"site_id": 2, "kind": "rush", "factor": 1, "first_days_off": 1},
    ]
    sites = [
        {"site_id": site_id, "first_day": sunday, "last_day": monday}
        for site_id in (1, 2)
    ]
    planned_df = site_rule_bookings(
        spark, deliver(tmp_path, sites=sites, booking_rules=rules)
    )
    assert collect_sorted_rows(
        planned_df.filter("bk_total > 0").select(
            "site_id", "ts", "final_weight", "bk_internal", "bk_eye"
        )
    ) == [
        (1, parse_ts("2024-01-08 00:00"), 0.69, 55, 48),
        (1, parse_ts("2024-01-08 23:30"), 0.69, 55, 48),
        (2, parse_ts("2024-01-08 09:00"), 0.69, 55, 24),
    ]
    assert planned_df.count() == 2 * 2 * 48


def test_overlapping_rules_match_sql_definition(
    spark, awkward_dir, tmp_path, session_settings
):
    rng = random.Random(5)
    sites = read_input_rows(awkward_dir, "sites")
    bounds = {
        "weekday": range(7),
        "month": range(1, 13),
        "time": ["00:00", "08:10", "12:00", "17:30", "23:59"],
    }

    def make_random_rule():
        kind = rng.choice(["time", "weekday", "rush", "season"])
        return {
            "site_id": rng.choice([*(site["site_id"] for site in sites[:-1]), 999]),
            "rule_no": rng.randrange(10),
            "kind": kind,
            "factor": rng.choice(
                [0, 0.29, 1.333333, 99.999999, rng.randrange(200) / 100]
            ),
            "department": (
                rng.choice([None, *DEPARTMENT_COLUMNS[:3]])
                if kind == "season"
                else None
            ),
            "first_days_off": rng.choice([None, None, 0, 1]),
            "last_days_off": rng.choice([None, 1, 3]),
        } | {
            f"{prefix}_{name}": rng.choice([None, rng.choice(bounds[name])])
            for name in bounds
            for prefix in ("first", "last")
        }

    payloads = read_input_rows(awkward_dir, "holiday_payloads")
    data_dir = deliver(
        tmp_path,
        sites=sites,
        holiday_payloads=payloads,
        booking_rules=[make_random_rule() for _ in range(200)] * 2,
    )
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with written_plans() as plans:
        assert_matches_sql_definition(
            site_rule_bookings(spark, data_dir), "_planned_bookings", data_dir
        )
    assert "NestedLoop" not in plans[0] and "Cartesian" not in plans[0]
    assert plans[0].index("Generate") < plans[0].index(
        "Exchange"
    ), "slots are made after the last shuffle"


@pytest.mark.parametrize(
    "fault",
    [
        {"rule_no": None},
        {"kind": "Time"},
        {"factor": -1},
        {"factor": 1 / 3},
        {"factor": 100},
        {"department": "bk_eye"},
        {"last_time": "9:00"},
        {"last_weekday": 7},
        {"first_month": 0},
        {"first_days_off": 2, "last_days_off": 1},
    ],
    ids=str,
)
def test_validation_error_identifies_invalid_rule(spark, fault):
    with pytest.raises(LotcastError, match="of site 7"):
        validate_rules(
            make_df(
                spark, "booking_rules", [BASE_RULE, BASE_RULE | {"site_id": 7} | fault]
            )
        )


def test_lead_coverage_matches_hand_computed_values(spark):
    slot = parse_ts("2025-10-20 10:00")
    scenarios = {
        "booked exactly two days ahead": [
            (2 * DAY, "created", slot),
            (-HOUR, "completed", slot),
        ],
        "cancelled, booked again": [
            (3 * DAY, "created", slot),
            (2 * DAY, "cancelled", None),
            (HOUR, "created", slot),
        ],
        "moved beyond the end of the feed": [
            (DAY, "created", slot),
            (HOUR, "created", slot + DAY),
        ],
    }
    events = [
        (
            10 * booking_id + step,
            booking_id,
            1,
            "eye",
            slot_ts,
            event_type,
            slot - lead_time,
            None,
        )
        for booking_id, scenario in enumerate(scenarios.values())
        for step, (lead_time, event_type, slot_ts) in enumerate(scenario)
    ]
    coverage_by_lead = [
        (2, 2, 1, 0.5),
        (1, 2, 1, 0.5),
        (1, 2, 1, 0.5),
        *[(0, 2, 0, 0.0)] * 7,
    ]
    expected = [(1, lead, *metrics) for lead, metrics in enumerate(coverage_by_lead, 1)]
    assert (
        collect_sorted_rows(
            compute_lead_coverage(make_df(spark, "booking_events", events * 2))
        )
        == expected
    )


def test_with_next_time_finds_next_event_within_and_across_hours(spark):
    rng = random.Random(1)
    series = {
        key: sorted(
            {parse_ts("1969-12-31") + rng.random() * 9**key * HOUR for _ in range(60)}
        )
        for key in range(4)
    }
    events_df = make_df(
        spark,
        "key INT, ts TIMESTAMP_NTZ",
        [(key, ts) for key, times in series.items() for ts in times],
    )
    expected = [
        (key, *pair)
        for key, times in series.items()
        for pair in zip(times, [*times[1:], None], strict=True)
    ]
    assert (
        collect_sorted_rows(with_next_time(events_df, ["key"], "ts", "next_ts"))
        == expected
    )
