"""Tests that jobs run model-independent steps while models train in the background."""

import time
from pathlib import Path

import pytest

from lotcast.errors import MissingInputError, NoTrainingRowsError
from lotcast.plans.forecasts.refresh import forecast_refresh_upsert
from lotcast.plans.training import horizons
from tests.helpers import parse_ts, deliver, collect_sorted_rows

STORED_FORECASTS = [
    (1, 7, parse_ts("2024-03-05 10:00"), "short", parse_ts("2024-03-04 10:00"), 12.5)
]


def test_current_forecasts_write_starts_before_training_finishes(
    spark, tmp_path, out_dir, monkeypatch
):
    def block_until_write_starts(*_):
        deadline = time.monotonic() + 120
        while not Path(out_dir, "current_forecasts").exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)
        return {}

    monkeypatch.setattr(horizons, "train_models", block_until_write_starts)
    monkeypatch.setattr(horizons, "load_models", lambda *_: {})
    data_dir = deliver(
        tmp_path,
        stored_forecasts=STORED_FORECASTS,
        forecast_requests=[],
        slot_history=[],
    )
    assert collect_sorted_rows(
        forecast_refresh_upsert(spark, data_dir, out_dir).select(
            "site_id", "predicted_cars"
        )
    ) == [(7, 12)]


def test_missing_models_raise_before_any_write(spark, tmp_path, out_dir):
    data_dir = deliver(
        tmp_path, stored_forecasts=STORED_FORECASTS, forecast_requests=[]
    )
    with pytest.raises(MissingInputError):
        forecast_refresh_upsert(spark, data_dir, out_dir, str(tmp_path / "models"))
    assert not Path(out_dir).exists()


def test_training_error_propagates_even_if_models_are_unused(spark, tmp_path):
    with pytest.raises(NoTrainingRowsError), horizons.coming_models(
        spark, deliver(tmp_path, slot_history=[])
    ):
        pass
