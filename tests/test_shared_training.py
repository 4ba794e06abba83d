"""Test that horizons with the same training rows share passes over the data."""

from dataclasses import replace
from unittest.mock import patch

from lotcast.models import forest, horizon_model
from lotcast.models.horizon_model import HorizonModel
from lotcast.models.inputs import prepare_horizon_rows
from lotcast.plans.training.horizons import train_models
from tests.helpers import SLOT, parse_ts, make_df


def test_short_horizons_train_jointly_and_match_standalone_models(
    spark, out_dir, small_forest, monkeypatch
):
    monkeypatch.setattr(horizon_model, "MAX_ROWS_FOR_SPARK_ML", 100)
    monkeypatch.setattr(forest, "ROWS_PER_BLOCK", 200)
    rows = []
    for i in range(500):
        booked, pm10, grade = i % 2, float(i % 11), i % 3
        features = {
            "site_id": i % 7,
            "ts": parse_ts("2024-03-04") + i * SLOT,
            "bk_total": booked,
            "pm10": pm10,
        }
        rows.append(
            features
            | {"pm25_grade": grade, "parked": 100 * booked + int(pm10) + 4 * grade}
        )
    slots_df = make_df(spark, "slot_history", rows)
    settings = replace(small_forest, max_depth=3, by_half_hour=True)
    with patch.object(
        horizon_model, "grow_forest", wraps=forest.grow_forest
    ) as grow_forest_spy:
        models = train_models(slots_df, out_dir, ["short", "vshort"], settings)
    assert (grow_forest_spy.call_count, list(models)) == (1, ["short", "vshort"])
    for horizon, model in models.items():
        standalone_model = HorizonModel.fit(
            prepare_horizon_rows(slots_df, horizon), horizon, settings
        )
        trees = [
            fitted_model.forest.toDebugString.splitlines()[1:]
            for fitted_model in (model, standalone_model)
        ]
        assert (model.layout, trees[0]) == (standalone_model.layout, trees[1])
