"""Superseded outlooks are filtered out before they are expanded into slots."""

import pytest

from lotcast.operators.joins import join_lookup
from tests.helpers import HOUR, parse_ts, deliver, make_df, collect_sorted_rows

NOW = parse_ts("2024-03-05 07:00")
TARGET = parse_ts("2024-03-06 10:00")


def make_outlook(outlook_id, hours_ago, **measures):
    issued_at = NOW - hours_ago * HOUR
    period = {
        "station_id": 5,
        "forecast_type": "short",
        "target_from": TARGET,
        "target_until": TARGET + HOUR,
    }
    return (
        {"outlook_id": outlook_id, "issued_at": issued_at, "received_at": issued_at}
        | period
        | measures
    )


@pytest.mark.parametrize("key_type", ["INT", "BIGINT"])
def test_join_lookup_matches_composite_keys_across_integer_types(spark, key_type):
    df = make_df(spark, "a BIGINT, b BIGINT", [(1, 2), (1, None), (2, 1)])
    lookup_df = make_df(
        spark, f"a {key_type}, b {key_type}, name STRING", [(1, 2, "x"), (1, None, "y")]
    )
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, ["a", "b"])
    ) == collect_sorted_rows([(1, 2, "x"), (1, None, None), (2, 1, None)])
