"""Tests that the training history is deduplicated by slot, shuffling only the slots that have duplicates."""

import pytest

from lotcast.operators import latest
from lotcast.plans.training.horizons import load_training_history
from lotcast.sources.inputs import read_history
from tests.helpers import SLOT, parse_ts, deliver, collect_sorted_rows

SLOTS = [
    {"site_id": i % 3, "ts": parse_ts("2024-03-04") + i * SLOT, "parked": i}
    for i in range(30)
]
NULL_KEY_ROW = {"site_id": None, "ts": None, "parked": 1}


@pytest.mark.parametrize(("broadcast_repeats", "staged_rows"), [(4, 5), (3, 32)])
def test_stages_only_duplicate_slots_unless_over_broadcast_limit(
    spark, tmp_path, monkeypatch, broadcast_repeats, staged_rows
):
    monkeypatch.setattr(latest, "MAX_BROADCAST_REPEATS", broadcast_repeats)
    deliver(tmp_path, slot_history=[*SLOTS, NULL_KEY_ROW])
    data_dir = deliver(
        tmp_path,
        slot_history=[*SLOTS[:2], SLOTS[0], SLOTS[2] | {"parked": 99}, NULL_KEY_ROW],
    )
    history_df = load_training_history(spark, data_dir)
    expected_df = read_history(spark, data_dir)
    assert (history_df.dtypes, collect_sorted_rows(history_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )
    staged_dfs = [
        spark.read.parquet(path)
        for path in history_df.inputFiles()
        if "slot_history" not in path
    ]
    assert sum(df.count() for df in staged_dfs if "parked" in df.columns) == staged_rows
