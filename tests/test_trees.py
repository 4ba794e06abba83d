"""Tests for the regression trees used by the per-site models."""

import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lotcast.models.settings import ForestSettings
from lotcast.models.trees import grow_trees


def fit_predict(train_features, labels, test_features, trees=20, **options):
    forest = grow_trees(
        train_features, labels, ForestSettings(trees, **options), range(trees)
    )
    return forest.votes(test_features).mean(axis=1)


def test_root_split_minimizes_squared_error():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 20, (200, 4)).astype(float)
    labels = rng.normal(size=200)
    stump = grow_trees(
        features,
        labels,
        ForestSettings(trees=1, max_depth=1, min_leaf_rows=1),
        range(1),
    )

    bootstrap_idx = np.repeat(
        np.arange(200),
        np.random.default_rng([42, 0]).multinomial(200, np.full(200, 1 / 200)),
    )

    def squared_error(split):
        left_mask = features[bootstrap_idx, split[0]] <= split[1]
        return sum(
            y.var() * len(y)
            for y in (
                labels[bootstrap_idx][left_mask],
                labels[bootstrap_idx][~left_mask],
            )
        )

    best_split = min(
        ((column, threshold) for column in range(4) for threshold in range(19)),
        key=squared_error,
    )
    assert (stump.split_input[0], stump.value[0]) == best_split


def test_feature_interaction_generalizes_to_unseen_rows():
    features = np.random.default_rng(2).uniform(0, 10, (3_000, 5))
    labels = np.where(features[:, 0] > 5, 10 * features[:, 1], 3)
    predicted = fit_predict(
        features[:2_000], labels[:2_000], features[2_000:], input_share=0.6
    )
    assert np.mean((predicted - labels[2_000:]) ** 2) < 0.05 * labels.var()


def test_splits_on_sparse_feature():
    rain = np.concatenate([np.zeros(5_000), np.linspace(0.1, 50, 100)])[:, None]
    predicted = fit_predict(
        rain, 100.0 * (rain[:, 0] > 0), np.array([[0.0], [0.1], [80.0]])
    )
    assert predicted.tolist() == [0, 100, 100]


def test_skips_split_below_min_gain():
    features = np.tile([[0.0], [1.0], [2.0]], (100, 1))
    labels = np.tile([10.0, 11.0, 500.0], 100)
    assert len(set(fit_predict(features, labels, features[:3]))) == 2
    assert fit_predict(features, labels, features[:3], min_gain_share=0).tolist() == [
        10,
        11,
        500,
    ]


@settings(deadline=None, database=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 50), st.integers(2, 5)),
        elements=st.integers(-1_000, 1_000),
    )
)
def test_predictions_stay_within_label_range(dataset):
    features, labels = dataset[:, 1:], dataset[:, 0]
    predicted = fit_predict(
        features,
        labels,
        np.vstack([features, features * 1e9]),
        trees=3,
        input_share=0.3,
    )
    assert labels.min() <= predicted.min() and predicted.max() <= labels.max()


def test_unused_bins_do_not_inflate_peak_memory():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 3, (300, 6)).astype(float)
    labels = rng.normal(size=300)
    peak_bytes = []
    predictions = []
    for max_bins in (4, 1_000):
        tracemalloc.start()
        predictions.append(
            grow_trees(
                features, labels, ForestSettings(max_bins=max_bins), range(20)
            ).votes(features)
        )
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert np.array_equal(*predictions) and peak_bytes[1] < 2 * peak_bytes[0]
