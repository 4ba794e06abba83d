"""Test the generic operators against single-window and plain Python references, and under key skew."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id
from lotcast.operators.interpolation import (
    SLOTS_PER_BLOCK,
    fill_gaps,
    from_tenths,
    to_tenths,
    upsample,
)
from lotcast.operators.joins import find_substring_matches, join_lookup
from lotcast.operators.latest import get_earliest_records, get_latest_records
from lotcast.operators.series import apply_chunked_window, with_running_totals
from tests import brute_force
from tests.helpers import (
    DAY,
    HOUR,
    SLOT,
    assert_rows_equal,
    parse_ts,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

SERIES_SCHEMA = "key INT, ts TIMESTAMP_NTZ, value DOUBLE"
START = parse_ts("2016-01-01")


@pytest.fixture(scope="module")
def points():
    """Return time series spanning the Unix epoch, with zero to dozens of rows per chunk and varying null rates."""
    rng, rows = random.Random(3), []
    for key, (size, null_rate) in enumerate(
        [(1, 0), (2, 0.5), (12, 0.3), (40, 0.9), (90, 0.4), (400, 0.97), (20, 1)]
    ):
        for step in rng.sample(range(400 * 24), size):
            value = None if rng.random() < null_rate else rng.randrange(-300, 300) / 10
            rows.append((key, parse_ts("1969-06-01") + HOUR * step, value))
    return rows


def test_chunked_lead_and_lag_match_single_window(spark, points):
    def with_lead_and_lag(df, window):
        lead_df = df.withColumn("ahead", expr(f"lead(ts, 3) OVER ({window})"))
        return lead_df.withColumn(
            "mixed",
            expr(f"array(lag(ts, 3) OVER ({window}), lag(ahead, 2) OVER ({window}))"),
        )

    series_df = make_df(spark, SERIES_SCHEMA, points)
    assert_rows_equal(
        apply_chunked_window(series_df, ["key"], 3, with_lead_and_lag),
        with_lead_and_lag(series_df, "PARTITION BY key ORDER BY ts"),
    )


def test_chunked_running_totals_match_single_window(spark, points):
    series_df = make_df(spark, SERIES_SCHEMA, points)
    non_null_expr = "int(value IS NOT NULL)"
    expected_df = series_df.selectExpr(
        "*",
        f"sum({non_null_expr}) OVER (PARTITION BY key ORDER BY ts)",
        f"sum({non_null_expr}) OVER (PARTITION BY key)",
    )
    assert_rows_equal(
        with_running_totals(series_df, ["key"], {"known": non_null_expr}), expected_df
    )


def test_fill_gaps_interpolates_across_multiple_chunks(spark, points):
    series_by_key = {
        key: {ts: value for row_key, ts, value in points if row_key == key}
        for key, _, _ in points
    }
    expected = [
        (
            key,
            ts,
            brute_force.round_half_even(
                brute_force.interpolate_at(series_by_key[key], ts), 12
            ),
        )
        for key, ts, _ in points
    ]
    assert_rows_equal(
        fill_gaps(make_df(spark, SERIES_SCHEMA, points), ["key"], ["value"]).drop(
            "value_source"
        ),
        expected,
    )


def test_fill_gaps_labels_value_source(spark):
    rows = [
        (1, START + HOUR * step, value)
        for step, value in enumerate([None, 1, None, 3, None])
    ] + [(2, START, None)]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            fill_gaps(make_df(spark, SERIES_SCHEMA, rows), ["key"], ["value"])
        )
    ] == [
        (1, "carried_back"),
        (1, "measured"),
        (2, "interpolated"),
        (3, "measured"),
        (3, "carried_forward"),
        (None, "none"),
    ]


def test_upsample_interpolates_by_time_and_ends_at_last_row(spark):
    rows = [(1, START, 1), (1, START + HOUR, 3), (1, START + 4 * HOUR, 9)]
    expected = [
        (1, START + SLOT * step, step + 1, gap)
        for step, gap in enumerate([0, 1, 0, 3, 3, 3, 3, 3, 0])
    ]
    assert (
        collect_sorted_rows(
            upsample(make_df(spark, SERIES_SCHEMA, rows), ["key"], ["value"])
        )
        == expected
    )


def test_upsample_is_exact_for_multi_block_gap_with_extreme_values(spark):
    endpoints = {START: 0.1, START + SLOT * (3 * SLOTS_PER_BLOCK + 6): 99_999_999.8}
    tenths_df = make_df(
        spark, SERIES_SCHEMA, [(1, *endpoint) for endpoint in endpoints.items()]
    ).withColumn("value", to_tenths("value"))
    slots_df = upsample(tenths_df, ["key"], ["value"]).select(
        "ts", from_tenths("value")
    )
    expected = [
        (ts, brute_force.round_half_even(brute_force.interpolate_at(endpoints, ts)))
        for ts in brute_force.slots_between(endpoints)
    ]
    assert collect_sorted_rows(slots_df) == expected


def test_midpoints_round_half_to_even(spark):
    pairs = [(0.2, 0.3), (0.3, 0.4), (-0.2, -0.3), (-0.1, 0.0), (1.1, 1.2)]
    rows = [
        (key, START + HOUR * step, value)
        for key, pair in enumerate(pairs)
        for step, value in enumerate(pair)
    ]
    slots_df = upsample(
        make_df(spark, SERIES_SCHEMA, rows).withColumn("value", to_tenths("value")),
        ["key"],
        ["value"],
    )
    midpoints = collect_sorted_rows(
        slots_df.filter("minute(ts) = 30").select("key", from_tenths("value"))
    )
    assert [str(value) for _, value in midpoints] == [
        "0.2",
        "0.4",
        "-0.2",
        "0.0",
        "1.2",
    ]


def test_long_series_is_distributed_across_partitions(spark):
    series_df = make_df(
        spark, SERIES_SCHEMA, [(1, START + DAY * step, step) for step in range(3_000)]
    )
    filled_df = fill_gaps(series_df, ["key"], ["value"]).select(
        "value", spark_partition_id()
    )
    assert (
        max(Counter(partition_id for _, partition_id in filled_df.collect()).values())
        < 1_000
    )


@pytest.mark.parametrize("order_by", [["version"], ["version", "text"]])
def test_latest_and_earliest_records_preserve_nulls(spark, order_by):
    df = make_df(
        spark,
        "key INT, version INT, text STRING",
        [(1, 1, "a"), (1, 2, None), (1, 2, None), (None, 3, "b")],
    )
    assert collect_sorted_rows(get_latest_records(df, ["key"], order_by)) == [
        (None, 3, "b"),
        (1, 2, None),
    ]
    assert collect_sorted_rows(get_earliest_records(df, ["key"], order_by)) == [
        (None, 3, "b"),
        (1, 1, "a"),
    ]


def test_null_join_keys_do_not_match(spark):
    df = make_df(spark, "a INT, b INT", [(1, 1), (1, None), (2, 2)])
    lookup_df = make_df(
        spark, "a INT, b INT, found STRING", [(1, 1, "yes"), (1, None, "no")]
    )
    assert collect_sorted_rows(join_lookup(df, lookup_df, ["a", "b"])) == [
        (1, None, None),
        (1, 1, "yes"),
        (2, 2, None),
    ]


def test_skewed_key_is_split_when_lookup_is_too_large_to_broadcast(
    spark, session_settings
):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = spark.range(0, 60_000, 1, 10).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"]).select(
        "id", "count", spark_partition_id()
    )
    hot_key_counts = Counter(
        partition_id
        for _, count, partition_id in joined_df.collect()
        if count == 20_000
    )
    assert "skew=true" in get_executed_plan(joined_df)
    assert hot_key_counts.total() == 20_000 and max(hot_key_counts.values()) <= 5_000


def test_find_substring_matches_returns_all_distinct_pairs(spark):
    rng = random.Random(5)
    texts, substrings = (
        ["".join(rng.choices("ab .%가🎈", k=rng.randrange(size))) for _ in range(80)]
        for size in (12, 5)
    )
    matches_df = find_substring_matches(
        make_df(spark, "text STRING", [(text,) for text in [*texts, None]]),
        "text",
        make_df(
            spark, "part STRING", [(substring,) for substring in [*substrings, None]]
        ),
        "part",
    )
    assert collect_sorted_rows(matches_df) == sorted(
        {
            (text, substring)
            for text in texts
            for substring in substrings
            if substring and substring in text
        }
    )


def test_upsample_expands_long_gap_only_around_requested_days(spark):
    series_df = make_df(
        spark,
        SERIES_SCHEMA,
        [(key, START + days * DAY, days) for key in (1, 2) for days in (0, 200)],
    )
    day = (START + 100 * DAY).date()
    days_df = make_df(
        spark, "key INT, slot_date DATE", [(1, day), (1, day), (None, day), (2, None)]
    )
    pruned_rows, all_rows = (
        set(
            collect_sorted_rows(
                upsample(series_df, ["key"], ["value"], days=day_filter)
            )
        )
        for day_filter in (days_df, None)
    )
    assert (
        {row for row in all_rows if (row[0], row[1].date()) == (1, day)}
        < pruned_rows
        < all_rows
    )
    assert upsample(series_df, ["key"], ["value"], days=days_df).count() == 7 * 48
