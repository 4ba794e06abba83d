"""Tests for model training, persistence and evaluation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector

from lotcast.errors import LotcastError, MissingInputError
from lotcast.models import inputs
from lotcast.models.horizon_model import MIN_ROWS_PER_TASK, HorizonModel
from lotcast.models.inputs import holiday_vocabulary, prepare_horizon_rows
from lotcast.plans.training.holdout import holdout_forecast, site_models_holdout
from lotcast.plans.training.horizons import (
    get_default_model_dir,
    horizon_models_evaluate,
    load_models,
    load_or_train_models,
    score_horizons,
    train_models,
)
from lotcast.schemas import HORIZONS
from lotcast.session import staged
from lotcast.sources.inputs import read_history
from lotcast.sources.publishing import OutputDirectory
from lotcast.sources.table import Table
from tests.brute_force import group_by
from tests.helpers import (
    SLOT,
    assert_rows_equal,
    parse_ts,
    run_sql_definition,
    deliver,
    get_executed_plan,
    make_df,
    read_input_rows,
    count_publications,
    collect_sorted_rows,
)


def r2(rows):
    parked, predicted = np.array([(row.parked, row.predicted) for row in rows]).T
    return 1 - np.sum((parked - predicted) ** 2) / np.sum((parked - parked.mean()) ** 2)


def get_slots_in_split(data_dir, horizon, split):
    split_col = "mid_split" if horizon == "mid" else "slot_split"
    return {
        (row["site_id"], row["ts"])
        for row in run_sql_definition("ordered_split", data_dir)
        if row[split_col] == split
    }


def perturb_held_out_labels(data_dir):
    """Return the slot history with the label overwritten in every row outside the training splits."""
    train_keys = get_slots_in_split(data_dir, "vshort", "train") | get_slots_in_split(
        data_dir, "mid", "train"
    )
    slots = read_input_rows(data_dir, "slot_history")
    return [
        (
            slot
            if (slot["site_id"], slot["ts"]) in train_keys
            else slot | {"parked": 9_999}
        )
        for slot in slots
    ]


@pytest.mark.parametrize(
    ("horizon", "rows", "columns"),
    [
        ("vshort", "_slots", 21),
        ("short", "_slots", 21),
        ("mid", "_operating_slots", 18),
    ],
)
def test_standard_models_train_on_all_rows(
    training, models, sample_dir, horizon, rows, columns
):
    report = training[1][horizon]
    slots = run_sql_definition(rows, sample_dir)
    holidays = sorted({slot["holiday_name"] for slot in slots if slot["holiday_name"]})
    assert (report.train_rows, report.input_count) == (
        len(slots),
        columns + len(holidays),
    )
    assert report.train_r2 >= 0.9

    model = models[horizon]
    assert model.layout.holidays == holidays
    assert (
        model.forest.getNumTrees,
        model.forest.getSeed(),
        model.forest.numFeatures,
    ) == (100, 42, report.input_count)


def test_evaluation_metrics_match_reference_formulas(
    spark, sample_dir, model_dir, models
):
    expected = []
    for horizon, model in models.items():
        scored_df = model.predict(
            prepare_horizon_rows(read_history(spark, sample_dir), horizon)
        )
        test_keys = get_slots_in_split(sample_dir, horizon, "test")
        rows = collect_sorted_rows(
            scored_df.select("site_id", "ts", "parked", "predicted")
        )
        y, p = np.array([row[2:] for row in rows if row[:2] in test_keys]).T
        n = len(y)
        k = len(model.layout.names)
        e = abs(y - p)
        r2_score = 1 - sum(e**2) / sum((y - y.mean()) ** 2)
        errors = (
            e.mean(),
            np.median(e),
            np.sqrt(np.mean(e**2)),
            np.sqrt(np.mean((np.log1p(y) - np.log1p(p)) ** 2)),
        )
        other_metrics = (
            np.mean(200 * e / (y + p + 1e-10)),
            np.mean(p - y),
            e.max(),
            100 * np.mean(e <= 20),
        )
        expected.append(
            (
                horizon,
                n,
                k,
                r2_score,
                1 - (1 - r2_score) * (n - 1) / (n - k - 1),
                *errors,
                *other_metrics,
            )
        )
        assert r2_score >= 0.85 and other_metrics[-1] >= 75
    assert_rows_equal(horizon_models_evaluate(spark, sample_dir, model_dir), expected)


def test_horizon_models_predict_without_python_udfs(spark, sample_dir, models):
    for horizon, model in models.items():
        assert "Python" not in get_executed_plan(
            model.predict(
                prepare_horizon_rows(read_history(spark, sample_dir), horizon)
            )
        )


def test_retraining_overwrites_model_and_round_trips(
    spark, tiny_dir, awkward_dir, out_dir, small_forest
):
    train_models(read_history(spark, tiny_dir), out_dir, ["short"], small_forest)
    slots_df = read_history(spark, awkward_dir)
    trained = train_models(slots_df, out_dir, ["short"], small_forest)["short"]
    reloaded = load_models(spark, out_dir, ["short"])["short"]

    features_df = prepare_horizon_rows(slots_df, "short")
    before_df = trained.predict(features_df)
    after_df = reloaded.predict(features_df.select(*reversed(features_df.columns)))
    assert collect_sorted_rows(before_df) == collect_sorted_rows(
        after_df.select(*before_df.columns)
    )
    assert (
        OutputDirectory(spark, f"{out_dir}/short").notes()["inputs"]
        == trained.layout.names
    )


def test_missing_models_in_explicit_dir_raise_instead_of_training(
    spark, tiny_dir, out_dir
):
    with pytest.raises(MissingInputError):
        load_or_train_models(spark, tiny_dir, out_dir)


def test_default_models_are_trained_once_per_history(spark, awkward_dir, tmp_path):
    slots = read_input_rows(awkward_dir, "slot_history")
    data_dir = deliver(tmp_path, slot_history=slots[:40])
    default_dir = get_default_model_dir(spark, data_dir)
    for _ in range(2):
        load_or_train_models(spark, data_dir, horizons=["vshort"])
    assert count_publications(f"{default_dir}/vshort") == 1
    assert (
        get_default_model_dir(spark, deliver(tmp_path, slot_history=slots[40:]))
        != default_dir
    )


def test_training_on_empty_input_raises(spark):
    with pytest.raises(LotcastError, match="no rows to train the mid model"):
        HorizonModel.fit(
            prepare_horizon_rows(make_df(spark, "slot_history", []), "mid"), "mid"
        )


def test_holiday_vocabulary_over_limit_raises(spark, monkeypatch):
    monkeypatch.setattr(inputs, "MAX_HOLIDAY_NAMES", 2)
    with pytest.raises(LotcastError, match="more than 2 values"):
        holiday_vocabulary(
            make_df(spark, "holiday_name STRING", [("a",), ("b",), ("c",)])
        )


def test_holdout_accuracy(spark, sample_dir):
    by_horizon = group_by(
        holdout_forecast(spark, sample_dir).collect(), lambda row: row.forecast_type
    )
    for horizon in HORIZONS:
        rows = by_horizon[horizon]
        assert sorted((row.site_id, row.ts) for row in rows) == sorted(
            get_slots_in_split(sample_dir, horizon, "test")
        )
        assert r2(rows) >= 0.75


def test_holdout_labels_do_not_leak_into_training(
    spark, awkward_dir, tmp_path, small_forest
):
    perturbed_dir = deliver(
        tmp_path, slot_history=reversed(perturb_held_out_labels(awkward_dir))
    )
    original_df, perturbed_df = (
        holdout_forecast(spark, path, small_forest)
        for path in (awkward_dir, perturbed_dir)
    )
    assert collect_sorted_rows(original_df.drop("parked")) == collect_sorted_rows(
        perturbed_df.drop("parked")
    )


def test_site_models_accuracy(spark, sample_dir, out_dir):
    rows = site_models_holdout(spark, sample_dir, out_dir).collect()
    assert sorted((row.site_id, row.ts) for row in rows) == sorted(
        get_slots_in_split(sample_dir, "vshort", "test")
    )
    assert r2(rows) >= 0.7

    train_keys = get_slots_in_split(sample_dir, "vshort", "train")
    train_slots = [
        slot
        for slot in run_sql_definition("_slots", sample_dir)
        if (slot["site_id"], slot["ts"]) in train_keys
    ]
    saved_shards = (
        Table(spark, f"{out_dir}/site_models")
        .read()
        .select("site_id", "tree_count", "inputs")
        .collect()
    )
    for site_id, slots in group_by(train_slots, lambda slot: slot["site_id"]).items():
        labels, site_rows = [slot["parked"] for slot in slots], [
            row for row in rows if row.site_id == site_id
        ]
        assert {row.train_rows for row in site_rows} == {len(slots)}
        assert min(labels) <= min(row.predicted for row in site_rows) and max(
            row.predicted for row in site_rows
        ) <= max(labels)
        shards = [shard for shard in saved_shards if shard.site_id == site_id]
        holidays = sorted(
            {slot["holiday_name"] for slot in slots if slot["holiday_name"]}
        )
        assert sum(shard.tree_count for shard in shards) == 100
        assert shards[0].inputs == inputs.get_input_names(
            inputs.HORIZON_COLUMNS["vshort"], holidays
        )


def test_site_model_depends_only_on_its_own_training_rows(
    spark, awkward_dir, tmp_path, small_forest
):
    single_site_dir = deliver(
        tmp_path,
        slot_history=[
            slot
            for slot in perturb_held_out_labels(awkward_dir)
            if slot["site_id"] == 1
        ],
    )
    all_site_rows, single_site_rows = (
        collect_sorted_rows(
            site_models_holdout(spark, path, settings=small_forest).drop("parked")
        )
        for path in (awkward_dir, single_site_dir)
    )
    assert [row for row in all_site_rows if row[0] == 1] == single_site_rows
    assert {row[0] for row in all_site_rows} == {
        1,
        2,
        4,
    }, "site 3 has a single row, and so none to train on"
    assert [row[-1] for row in all_site_rows if row[0] == 4] == [50]


@pytest.fixture(scope="module")
def long_history(spark, sample_dir):
    """Return the sample slots as a contiguous time series for a single site."""
    slots = run_sql_definition("_slots", sample_dir)
    rows = [
        slot | {"site_id": 1, "ts": parse_ts("2017-01-01") + SLOT * i}
        for i, slot in enumerate(slots)
    ]
    return staged(prepare_horizon_rows(make_df(spark, "slot_history", rows), "vshort"))


def test_horizon_model_is_independent_of_shuffle_partitions(
    long_history, small_forest, session_settings
):
    assert long_history.count() > MIN_ROWS_PER_TASK
    results = []
    for partitions in ("1", "30"):
        session_settings({"spark.sql.shuffle.partitions": partitions})
        model = HorizonModel.fit(long_history, "vshort", small_forest)
        results.append(
            collect_sorted_rows(model.predict(long_history).select("ts", "predicted"))
        )
    assert results[0] == results[1]


def test_scoring_uses_dense_vectors_and_sorts_by_features(spark, sample_dir, models):
    features_df = prepare_horizon_rows(read_history(spark, sample_dir), "vshort")
    assert {
        type(row["_inputs"])
        for row in models["vshort"].with_inputs(features_df).take(100)
    } == {DenseVector}
    assert (
        get_executed_plan(score_horizons(features_df, features_df, models)).count(
            "Sort [hour_no"
        )
        == 2
    )
