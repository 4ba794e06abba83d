"""Test the physical plan properties that determine how the jobs scale."""

import re
from datetime import date

import pytest

from lotcast.jobs import JOBS
from lotcast.operators.joins import filter_by_keys
from lotcast.plans.training.horizons import compute_site_test_starts
from lotcast.sources.inputs import read_input
from tests.helpers import (
    parse_ts,
    deliver,
    get_executed_plan,
    read_input_rows,
    written_plans,
)


@pytest.fixture
def plan_of(spark, tiny_dir, session_settings):
    """Provide a job runner that returns the final plan, with auto-broadcast disabled to simulate large tables."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def get_job_plan(job):
        result_df = JOBS[job](spark, tiny_dir)
        result_df.collect()
        return get_executed_plan(result_df)

    return get_job_plan


@pytest.fixture
def plans_of(spark, tiny_dir, session_settings):
    """Like ``plan_of``, but the runner returns the result's plan followed by the plans of all the job's writes."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def get_job_plans(job, **options):
        with written_plans() as plans:
            result_df = JOBS[job](spark, tiny_dir, **options)
        return [get_executed_plan(result_df), *plans]

    return get_job_plans


def find_table_scans(plans, table_name):
    return re.findall(rf"FileScan.*/{table_name}\.parquet.*", "\n".join(plans))


@pytest.mark.parametrize(
    "job",
    [
        "air_gap_fill",
        "weather_gap_fill",
        "ordered_split",
        "air_profile",
        "weather_profile",
    ],
)
def test_chunked_windows_scan_input_once(plan_of, job):
    plan = plan_of(job)
    assert (
        plan.count("FileScan") == 1
        and "ReusedExchange" in plan
        and "SinglePartition" not in plan
    )


def test_district_matching_avoids_cross_join(plan_of):
    assert not re.search(
        "NestedLoop|Cartesian|Broadcast", plan_of("site_air_station_match")
    )


def test_preview_applies_group_limit_before_shuffle(plan_of):
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", plan_of("history_head_tail")))
        == 2
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    filters, schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_of("daily_weather")
    ).groups()
    assert "GreaterThanOrEqual(ts,2023-06-01" in filters
    assert "temp_c" in schema and "humidity" not in schema


def test_both_test_splits_share_one_scan_of_three_columns(spark, tiny_dir):
    test_starts_df = compute_site_test_starts(
        read_input(spark, tiny_dir, "slot_history")
    )
    test_starts_df.collect()
    (schema,) = re.findall(r"ReadSchema: (.*)", get_executed_plan(test_starts_df))
    assert schema == "struct<site_id:bigint,ts:timestamp_ntz,is_holiday:int>"


@pytest.mark.parametrize("job", ["air_files_merge", "weather_files_merge"])
def test_landed_files_are_read_and_parsed_once(plans_of, job):
    assert len(find_table_scans(plans_of(job), "landed_files")) == 1


def test_site_and_date_filters_are_pushed_down_to_every_scan(
    plans_of, tiny_dir, model_dir
):
    request_params = {
        "site_id": 1,
        "day": date(2025, 10, 28),
        "as_of": parse_ts("2025-10-24 09:00"),
    }
    plans = plans_of("site_date_forecast", model_dir=model_dir, **request_params)
    scan_by_site, scan_by_booking = find_table_scans(plans, "booking_events")
    assert (
        "LessThanOrEqual(site_id,1)" in scan_by_site
        and "GreaterThanOrEqual(slot_ts,2025-10-28" in scan_by_site
    )
    assert "GreaterThanOrEqual(booking_id," in scan_by_booking
    (stations,) = (
        row
        for row in read_input_rows(tiny_dir, "outlook_stations")
        if row["site_id"] == 1
    )
    for kind in ("weather", "air"):
        (scan,), station_id = (
            find_table_scans(plans, f"{kind}_outlooks"),
            stations[f"{kind}_station_id"],
        )
        assert (
            f"GreaterThanOrEqual(station_id,{station_id}), LessThanOrEqual(station_id,{station_id})"
            in scan
        )
        assert "LessThanOrEqual(target_from,2025-10-28" in scan


def test_filter_by_keys_broadcasts_only_small_key_sets(spark):
    small_plan, large_plan = (
        get_executed_plan(
            filter_by_keys(spark.range(10**9), spark.range(num_keys), "id")
        )
        for num_keys in (100, 200_000)
    )
    assert "Broadcast" in small_plan and "Broadcast" not in large_plan


def test_outlook_errors_job_shuffles_outlooks_once(plan_of):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)", plan_of("weather_outlook_errors")
    )
    assert (
        sum("day_no" in keys for keys in shuffles) == 2
    ), "one for the outlooks and one for the observations"
    assert not any("outlook_id" in keys or "_key" in keys for keys in shuffles)
