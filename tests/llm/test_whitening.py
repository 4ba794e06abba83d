import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotcast.llm.embedding_jobs import whitened_embeddings
from lotcast.llm.qdwh import compute_eigenpairs, polar_factor
from lotcast.llm.saved_models import load_model, save_model
from lotcast.llm.whitening import (
    Moments,
    fit_whitening,
    compute_identity_error,
    compute_moments,
    unwhiten,
    whiten,
    fit_whitening_from_moments,
)
from tests.helpers import read_input_rows, collect_sorted_rows
from tests.llm.rows import make_vector_df

SPECTRA = {
    "even": np.linspace(-1, 2, 40),
    "graded": np.logspace(0, -15, 40),
    "repeated": np.repeat([3.0, 2, 1], 7),
    "nearly repeated": 1 + 1e-11 * np.arange(20),
    "low rank": np.append([5.0, 1], np.zeros(30)),
    "identity": np.ones(5),
    "zero": np.zeros(3),
    "single": np.array([4.0]),
}


def random_rotation(size, seed=0):
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size))).Q


def write_embeddings(directory, embeddings):
    columns = {
        "vec_id": np.arange(len(embeddings)),
        "embedding": pa.array(embeddings, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), directory / "embeddings.parquet")
    return str(directory)


def test_polar_factor_handles_ill_conditioned_matrix():
    left = random_rotation(20, 1)
    right = random_rotation(20, 2)
    assert polar_factor(left * np.logspace(0, -8, 20) @ right) == pytest.approx(
        left @ right, abs=1e-7
    )


@pytest.mark.parametrize("spectrum", SPECTRA)
@pytest.mark.parametrize("seed", range(3))
def test_compute_eigenpairs_recovers_known_spectrum(spectrum, seed):
    expected_values = SPECTRA[spectrum]
    rotation = random_rotation(len(expected_values), seed)
    matrix = rotation * expected_values @ rotation.T
    values, vectors = compute_eigenpairs(matrix)
    assert values == pytest.approx(sorted(expected_values, reverse=True), abs=1e-12)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(expected_values)), abs=1e-12)
    assert matrix @ vectors == pytest.approx(vectors * values, abs=1e-12)


@pytest.mark.parametrize("spectrum", SPECTRA)
@pytest.mark.parametrize("count", [0, 3, 99])
def test_leading_eigenpairs_match_full_spectrum(spectrum, count):
    rotation = random_rotation(len(SPECTRA[spectrum]))
    matrix = rotation * SPECTRA[spectrum] @ rotation.T
    values, vectors = compute_eigenpairs(matrix, count)
    assert values == pytest.approx(
        sorted(SPECTRA[spectrum], reverse=True)[:count], abs=1e-12
    )
    assert matrix @ vectors == pytest.approx(vectors * values, abs=1e-12)


def test_blocks_without_leading_eigenpairs_are_not_split():
    rotation = random_rotation(40)
    with patch("lotcast.llm.qdwh.polar_factor", wraps=polar_factor) as polar_factor_spy:
        compute_eigenpairs(rotation * SPECTRA["even"] @ rotation.T, 2)
    assert polar_factor_spy.call_count <= 8


def test_whitening_handles_invalid_vectors_duplicates_and_large_offset(spark):
    rng = np.random.default_rng(0)
    distinct_vectors = 1e9 + rng.standard_normal((200, 4)) * [
        9,
        3,
        1,
        0.1,
    ] @ random_rotation(4)
    valid_vectors = np.vstack([distinct_vectors, *[distinct_vectors[0]] * 100])
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [0.0] * 100_000,
        *([0.0, 0.0, 0.0, last] for last in (None, math.nan, math.inf)),
    ]
    df = make_vector_df(
        spark, valid_vectors.tolist() + invalid_vectors, pa.float64()
    ).repartition(5)
    model = fit_whitening(df, components=3)
    variances = np.linalg.eigvalsh(np.cov(valid_vectors.T, bias=True))[::-1]
    assert model.count == 300 and model.explained == pytest.approx(
        variances[:3] / variances.sum()
    )
    assert (
        compute_identity_error(df, model) < 1e-9
        and compute_identity_error(df.filter("vec_id < 200"), model) > 0.1
    )

    result_df = whiten(df, model)
    whitened = [row.whitened for row in result_df.orderBy("vec_id").collect()]
    assert result_df.columns == df.columns and whitened[300:] == [None] * len(
        invalid_vectors
    )
    assert np.cov(np.transpose(whitened[:300]), bias=True) == pytest.approx(
        np.eye(3), abs=1e-9
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None], [None]),
        ([[3, 4]] * 2, [[], []]),
        ([[0, 5, 0], [3, 5, 4]], [[-1], [1]]),
    ],
)
def test_whitening_drops_zero_variance_components(spark, vectors, expected):
    df = make_vector_df(spark, vectors, pa.int32())
    model = fit_whitening(df)
    assert [row.whitened for row in whiten(df, model).collect()] == [
        pytest.approx(row) for row in expected
    ]
    assert compute_identity_error(df, model) < 1e-12


def test_incremental_fit_from_saved_moments_matches_full_fit(spark, out_dir):
    rng = np.random.default_rng(1)
    old_batch = rng.integers(-50, 50, (120, 3)) + 10**6
    new_batch = rng.integers(-9, 9, (40, 3)) + [10**6 + 70, 10**6, 10**6]
    save_model(
        spark,
        out_dir,
        compute_moments(make_vector_df(spark, old_batch.tolist(), pa.int64())),
    )
    saved_moments = load_model(spark, out_dir, Moments)
    empty_moments = compute_moments(make_vector_df(spark, [], pa.int64()))
    new_moments = compute_moments(
        make_vector_df(spark, [*new_batch.tolist(), None], pa.int64())
    )
    model = fit_whitening_from_moments(
        empty_moments.merged(saved_moments).merged(new_moments).merged(empty_moments)
    )
    all_vectors = np.vstack([old_batch, new_batch])
    assert (
        model.count == 160 and model.totals.tolist() == all_vectors.sum(axis=0).tolist()
    )
    assert model.projection.T @ np.cov(
        all_vectors.T, bias=True
    ) @ model.projection == pytest.approx(np.eye(3), abs=1e-9)
    with pytest.raises(ValueError, match="dimensions"):
        saved_moments.merged(Moments(1, np.zeros(1), np.zeros((1, 1))))


def test_reconstruction_error_equals_discarded_variance(spark):
    valid_vectors = 100 + np.random.default_rng(2).standard_normal((50, 4)) * [
        9,
        3,
        1,
        0.1,
    ] @ random_rotation(4)
    df = make_vector_df(
        spark, [*valid_vectors.tolist(), None, [math.nan] * 4], pa.float64()
    )
    moments = compute_moments(df)
    variances = np.linalg.eigvalsh(np.cov(valid_vectors.T, bias=True))[::-1]
    for components in (4, 2, 0):
        model = fit_whitening_from_moments(moments, components)
        restored = [
            row[1]
            for row in collect_sorted_rows(
                unwhiten(whiten(df, model), model).select("vec_id", "restored")
            )
        ]
        assert restored[50:] == [None, None]
        assert ((restored[:50] - valid_vectors) ** 2).sum(
            axis=1
        ).mean() == pytest.approx(variances[components:].sum(), abs=1e-9)


def test_whitening_handles_equal_variance_components(spark):
    df = make_vector_df(spark, [[1, 1], [1, -1], [-1, 1], [-1, -1]], pa.int64())
    model = fit_whitening(df)
    assert (
        model.explained.tolist() == [0.5, 0.5]
        and compute_identity_error(df, model) < 1e-12
    )


def test_job_matches_dense_eigendecomposition(spark, tiny_dir, tmp_path):
    valid_vectors = [
        row["embedding"] for row in read_input_rows(tiny_dir, "embeddings")
    ]
    data_dir = write_embeddings(
        tmp_path, [*valid_vectors, None, [math.nan] * 64, [None] * 64]
    )
    x = np.floor(64 * np.array(valid_vectors)).astype(np.int64) + 1_000_000
    n = len(valid_vectors)
    values, vectors = (
        np.flip(part, -1) for part in np.linalg.eigh(np.cov(x.T, bias=True))
    )
    expected = (x - x.mean(axis=0)) @ vectors[:, :32] / np.sqrt(values[:32])
    deviations = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)

    rows = collect_sorted_rows(whitened_embeddings(spark, data_dir))
    assert [row[:4] for row in rows] == [
        (i, component, n, deviations[i]) for i in range(n) for component in range(1, 33)
    ]
    whitened, explained, errors = np.array([row[4:] for row in rows]).T.reshape(
        3, n, 32
    )
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-8
    )
    assert explained == pytest.approx(
        np.tile(values[:32] / values.sum(), (n, 1)), rel=1e-10
    )
    assert errors.min() == errors.max() < 1e-10


def test_job_handles_empty_table_and_int64_overflow(spark, tmp_path):
    assert whitened_embeddings(spark, write_embeddings(tmp_path, [])).collect() == []
    result_df = whitened_embeddings(
        spark, write_embeddings(tmp_path, [[-1e9], [0.0], [1e9]])
    )
    assert collect_sorted_rows(result_df.select("vec_id", "deviation")) == [
        (0, None),
        (1, 0),
        (2, None),
    ]
