"""Test that batch scoring jobs sort rows by feature values before passing them to the random forests."""

from unittest.mock import patch

import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import RandomForestRegressionModel

from lotcast.models.horizon_model import HorizonModel
from lotcast.models.inputs import prepare_horizon_rows
from lotcast.plans.serving.backfill import backfill
from lotcast.plans.training.holdout import half_hour_holdout
from lotcast.plans.training.horizons import train_models
from lotcast.plans.training.importance import compute_permutation_importance
from tests.helpers import SLOT, parse_ts, deliver, make_df, collect_sorted_rows

SLOTS = [
    {
        "site_id": 1,
        "ts": parse_ts("2024-03-04") + i * SLOT,
        "bk_total": i * 7 % 11,
        "parked": i * 7 % 11,
    }
    | {"holiday_name": "abcdef"[i % 6]}
    for i in range(200)
]


@pytest.fixture
def scored():
    """Yield a function that returns the DataFrames passed to any random forest's ``transform`` during the test."""
    original_transform = RandomForestRegressionModel.transform
    with patch.object(
        RandomForestRegressionModel,
        "transform",
        autospec=True,
        side_effect=original_transform,
    ) as transform_spy:
        yield lambda: [call.args[1] for call in transform_spy.call_args_list]


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def is_in_scoring_order(df):
    return any(
        "Sort [" in line and "hour_no" in line and "bk_total" in line
        for line in get_optimized_plan(df).splitlines()
    )


def test_both_half_hour_holdout_runs_score_sorted_rows(
    spark, tmp_path, small_forest, scored
):
    half_hour_holdout(spark, deliver(tmp_path, slot_history=SLOTS), small_forest)
    assert [is_in_scoring_order(df) for df in scored()] == [True, True]


def test_daily_weather_is_materialized_before_fit(spark, out_dir, small_forest):
    with patch.object(HorizonModel, "fit", wraps=HorizonModel.fit) as fit_spy:
        train_models(
            make_df(spark, "slot_history", SLOTS), out_dir, ["mid"], small_forest
        )
    assert "Window" not in get_optimized_plan(fit_spy.call_args.args[0])


def test_permutation_importance_scores_sorted_rows(spark, small_forest, scored):
    features_df = prepare_horizon_rows(make_df(spark, "slot_history", SLOTS), "short")
    compute_permutation_importance(
        features_df, HorizonModel.fit(features_df, "short", small_forest)
    )
    assert is_in_scoring_order(scored()[-1])


@pytest.mark.parametrize("horizon", ["short", "mid"])
def test_backfill_scores_sorted_dense_vectors_and_matches_pipeline(
    spark, small_forest, scored, horizon
):
    slots_df = make_df(spark, "slot_history", SLOTS)
    model = HorizonModel.fit(
        prepare_horizon_rows(slots_df, horizon), horizon, small_forest
    )
    predictions_df = backfill(slots_df, {horizon: model}).select("ts", "predicted")
    features_df = scored()[-1]
    assert is_in_scoring_order(features_df) and all(
        isinstance(row._inputs, DenseVector) for row in features_df.collect()
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        model.pipeline.transform(slots_df).select("ts", "predicted")
    )
