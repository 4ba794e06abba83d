"""Tests for level-wise random forest training on large datasets."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql.functions import expr

from lotcast.models import forest, histograms, horizon_model
from lotcast.models.histograms import LEAF, Bins, Block
from lotcast.models.horizon_model import HorizonModel, predict_by_horizon
from lotcast.models.inputs import prepare_horizon_rows
from lotcast.models.settings import ForestSettings
from tests.helpers import SLOT, parse_ts, make_df, collect_sorted_rows


@pytest.fixture
def slots(spark, monkeypatch):
    """Return slots exceeding the patched Spark ML row limit, labeled from bookings, temperature and holiday name."""
    monkeypatch.setattr(horizon_model, "MAX_ROWS_FOR_SPARK_ML", 100)
    monkeypatch.setattr(forest, "ROWS_PER_BLOCK", 200)
    rows = []
    for i in range(600):
        bookings = i % 2
        temp_c = (-5.0, None, 5.0)[i % 3]
        holiday_name = ("a", "b", "", None, "c")[i % 5]
        features = {
            "site_id": i % 7,
            "ts": parse_ts("2024-03-04") + i * SLOT,
            "bk_total": bookings,
            "temp_c": temp_c,
        }
        rows.append(
            features
            | {
                "holiday_name": holiday_name,
                "parked": 100 * bookings
                + 30 * (holiday_name == "b")
                + 7 * (temp_c == 5),
            }
        )
    return make_df(spark, "slot_history", rows)


def test_each_split_maximizes_gain_at_its_node():
    rng = np.random.default_rng(1)
    settings = ForestSettings()
    min_gain = 3
    bins = Bins([np.arange(5) + 0.5] * 3, 5)
    codes = rng.integers(0, 6, (4, 900)).astype(np.uint8)
    labels = (codes[0] > 2) * (
        50.0 + 9 * codes[1] + 30 * (codes[3] == 2) + rng.integers(0, 20, 900)
    )
    blocks = [
        Block(block_id, codes[:, indices], labels[indices])
        for block_id, indices in enumerate(np.split(np.arange(900), 3))
    ]
    tree, parents = histograms.create_leaves(np.zeros(1, complex), 0), None
    for _ in range(6):
        histogram = sum(
            histograms.build_level_histogram(tree, 7, [block], bins, settings.seed)
            for block in blocks
        )
        tree, parents = histograms.split_level(
            tree, 7, histogram, parents, bins, settings, min_gain
        )

    def split_rows(rows, cell):
        feature, split_bin = divmod(cell, 6)
        right_mask = (
            codes[feature, rows] == split_bin
            if feature == 3
            else codes[feature, rows] > split_bin
        )
        return rows[~right_mask], rows[right_mask]

    def compute_gain(rows, cell):
        if min(map(len, split_rows(rows, cell))) < settings.min_leaf_rows:
            return 0
        return labels[rows].var() - sum(
            labels[child_rows].var() * len(child_rows)
            for child_rows in split_rows(rows, cell)
        ) / len(rows)

    bootstrap_weights = np.concatenate(
        [
            histograms.sample_bootstrap_weights(settings.seed, 7, block)
            for block in blocks
        ]
    )
    rows_by_node = {0: np.repeat(np.arange(900), bootstrap_weights)}
    for node_id, node in enumerate(tree):
        rows = rows_by_node[node_id]
        best_gain = max(compute_gain(rows, cell) for cell in range(23))
        assert (node["size"], node["total"]) == (len(rows), labels[rows].sum())
        assert (node["left"] == LEAF) == (node["depth"] == 6 or best_gain < min_gain)
        if node["left"] != LEAF:
            assert [node["gain"], compute_gain(rows, node["cell"])] == pytest.approx(
                [best_gain, best_gain]
            )
            rows_by_node[node["left"]], rows_by_node[node["left"] + 1] = split_rows(
                rows, node["cell"]
            )
    assert tree["depth"].max() == 6


def test_each_tree_gets_independent_full_size_bootstrap_sample():
    block = Block(0, np.zeros((1, 100_000), np.uint8), np.zeros(100_000))
    first, second = (
        histograms.sample_bootstrap_weights(42, tree_id, block) for tree_id in (0, 1)
    )
    assert [
        first.mean(),
        first.var(),
        np.corrcoef(first, second)[0, 1],
    ] == pytest.approx([1, 1, 0], abs=0.02)


def test_level_wise_forest_is_saved_as_spark_ml_pipeline(
    spark, slots, out_dir, small_forest
):
    with patch.object(RandomForestRegressor, "fit", side_effect=AssertionError):
        model = HorizonModel.fit(
            prepare_horizon_rows(slots, "short"), "short", small_forest
        )
    model.save(spark, out_dir)
    reloaded = PipelineModel.load(out_dir)
    assert collect_sorted_rows(
        reloaded.transform(slots).select("ts", "predicted")
    ) == collect_sorted_rows(slots.select("ts", "parked"))
    forest_model = reloaded.stages[-1]
    assert (
        forest_model.getNumTrees,
        forest_model.getSeed(),
        forest_model.numFeatures,
    ) == (8, 42, len(model.layout.names))


def test_level_wise_forest_is_independent_of_partitioning(slots, small_forest):
    train_df = prepare_horizon_rows(slots, "short")
    settings = replace(small_forest, max_depth=2, input_share=0.3)
    first, second = (
        HorizonModel.fit(train_df.repartition(num_partitions), "short", settings)
        for num_partitions in (1, 5)
    )
    assert collect_sorted_rows(first.predict(train_df)) == collect_sorted_rows(
        second.predict(train_df)
    )


def test_fit_each_trains_once_and_prunes_to_each_depth(slots, small_forest):
    train_df = prepare_horizon_rows(slots, "short")
    param_grid = [replace(small_forest, max_depth=depth) for depth in (1, 2)]
    with patch.object(
        horizon_model, "grow_forest", wraps=forest.grow_forest
    ) as grow_forest_spy:
        shallow, deep = HorizonModel.fit_each(train_df, "short", param_grid)
    assert (
        grow_forest_spy.call_count,
        shallow.forest.totalNumNodes,
        deep.forest.totalNumNodes,
    ) == (1, 8 * 3, 8 * 7)
    assert collect_sorted_rows(shallow.predict(train_df)) == collect_sorted_rows(
        HorizonModel.fit(train_df, "short", param_grid[0]).predict(train_df)
    )


@pytest.mark.parametrize("held_draws", [900 * 12, 900 * 7])
def test_shared_node_aggregation_matches_per_tree_histograms(monkeypatch, held_draws):
    monkeypatch.setattr(histograms, "MIN_SHARED_DRAWS", 600)
    monkeypatch.setattr(histograms, "MAX_HELD_DRAWS", held_draws)
    monkeypatch.setattr(histograms, "_DRAWS_AT_ONCE", 2_000)
    rng = np.random.default_rng(2)
    settings = ForestSettings()
    bins = Bins([np.arange(5) + 0.5] * 3, 5)
    codes = rng.integers(0, 6, (4, 900)).astype(np.uint8)
    labels = (
        2.0**30 * (codes[0] > 3)
        - 2.0**27 * (codes[3] == 2)
        + rng.integers(0, 2**20, 900)
    )
    blocks = [
        Block(block_id, codes[:, indices], labels[indices])
        for block_id, indices in enumerate(np.split(np.arange(900), 3))
    ]
    trees = dict.fromkeys(range(12), histograms.create_leaves(np.zeros(1, complex), 0))
    parents = {}
    for depth in range(5):
        with patch.object(
            histograms, "_count_together", wraps=histograms._count_together
        ) as shared_count_spy:
            tree_histograms = dict(
                histograms.build_tree_histograms(trees, blocks, bins, settings.seed)
            )
        assert depth > 1 or shared_count_spy.call_count == 1
        for tree_id, tree in trees.items():
            assert np.array_equal(
                tree_histograms[tree_id],
                histograms.build_level_histogram(
                    tree, tree_id, blocks, bins, settings.seed
                ),
            )
            trees[tree_id], parents[tree_id] = histograms.split_level(
                tree,
                tree_id,
                tree_histograms[tree_id],
                parents.get(tree_id),
                bins,
                settings,
                0,
            )
    assert not list(histograms.build_tree_histograms(trees, [], bins, settings.seed))


def test_batch_scoring_matches_pipeline_predictions(
    spark, slots, out_dir, small_forest
):
    noisy_df = slots.withColumn("parked", expr("parked + pmod(hash(ts), 40)"))
    HorizonModel.fit(
        prepare_horizon_rows(noisy_df, "short"),
        "short",
        replace(small_forest, max_depth=9),
    ).save(spark, out_dir)
    model = HorizonModel.load(spark, out_dir)
    reference_model = replace(model, flat=None)
    # Cover temperatures below, at and above the split thresholds, plus an unseen holiday name.
    holiday_name = expr("replace(holiday_name, 'c', 'x')")
    overrides = {
        "temp_c": expr("temp_c / (site_id % 3 + 1)"),
        "holiday_name": holiday_name,
    }
    features_df = prepare_horizon_rows(slots.withColumns(overrides), "short")
    for input_df in (features_df, features_df.drop("holiday_name", "temp_c")):
        with patch.object(
            RandomForestRegressionModel, "transform", side_effect=AssertionError
        ):
            predictions = model.predict(input_df).select("ts", "predicted").collect()
        assert dict(predictions) == dict(
            reference_model.predict(input_df).select("ts", "predicted").collect()
        )

    requests_df = features_df.withColumn(
        "forecast_type", expr("get(array('vshort', 'short', 'other'), site_id % 4)")
    )
    actual_df, expected_df = (
        predict_by_horizon(
            requests_df, {"vshort": reference_model, "short": short_model}
        )
        for short_model in (model, reference_model)
    )
    assert actual_df.columns == expected_df.columns
    assert dict(actual_df.select("ts", "predicted").collect()) == dict(
        expected_df.select("ts", "predicted").collect()
    )


def test_chunked_shuffle_reassembles_binned_rows_into_sorted_blocks(
    spark, monkeypatch, session_settings
):
    monkeypatch.setattr(forest, "ROWS_PER_BLOCK", 200)
    monkeypatch.setattr(forest, "ROWS_PER_DEAL", 100)
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    column_exprs = (
        "id % 7 AS site_id",
        "timestamp_seconds(-id) AS ts",
        "double(id % 5) AS x",
        "int(NULL) AS flag_no",
    )
    train_df = spark.range(0, 600, 1, 2).selectExpr(*column_exprs, "id AS parked")
    blocks_df = forest._build_blocks(
        train_df, ["x"], Bins([np.arange(4) + 0.5], 3), 600
    )
    decoded_blocks = [
        (np.frombuffer(row.labels), np.frombuffer(row.codes, np.uint8).reshape(2, -1))
        for row in blocks_df.collect()
    ]
    assert sorted(np.concatenate([labels for labels, _ in decoded_blocks])) == list(
        range(600)
    )
    for labels, codes in decoded_blocks:
        assert list(labels) == sorted(labels, key=lambda label: (label % 7, -label))
        assert np.array_equal(codes, [labels % 5, np.full(len(labels), 3)])


@pytest.mark.parametrize("label", [3, 2**24 + 1])
def test_packed_histograms_sum_without_precision_loss(label):
    bins = Bins([np.arange(8) + 0.5], 1)
    root = histograms.create_leaves(np.zeros(1, complex), 0)
    histogram = np.arange(11)[:, None] % 3 * (1 + 1j * label)
    packed = [
        histograms.pack_histogram(part)
        for part in (histogram, 0 * histogram, 2 * histogram)
    ]
    assert np.array_equal(
        histograms.sum_packed_histograms(packed, root, bins), 3 * histogram
    )
