import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotcast.llm.clustering import (
    assign_clusters,
    describe_clusters,
    fit_centroids,
    refine_centroids,
)
from lotcast.llm.embedding_jobs import embedding_clusters
from lotcast.llm.nearest_centroid import find_nearest_centroids
from tests.helpers import read_input_rows, collect_sorted_rows
from tests.llm.rows import make_vector_df


def find_nearest_centroid(vector, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(vector, centroid, strict=True))
        for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def brute_force_centroids(rows, num_clusters, num_iterations):
    def get_sampling_key(row):
        return (
            sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest(),
            row[1],
        )

    centroids = [
        vector for _, vector in sorted(rows, key=get_sampling_key)[:num_clusters]
    ]
    for _ in range(num_iterations):
        members = [[] for _ in centroids]
        for _, vector in rows:
            members[find_nearest_centroid(vector, centroids)[0]].append(vector)
        means = (
            [sum(column) // len(vectors) for column in zip(*vectors, strict=True)]
            for vectors in members
        )
        centroids = [
            mean or previous for mean, previous in zip(means, centroids, strict=True)
        ]
    return centroids


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 10**6),
    st.integers(1, 9),
    st.integers(1, 20),
    st.sampled_from([1, 3, 100, 10**8]),
)
def test_nearest_centroid_search_matches_brute_force(
    seed, dimension, num_clusters, scale
):
    rng = np.random.default_rng(seed)
    offset = int(rng.choice([0, 10**8]))
    vectors, centroids = (
        rng.integers(-scale, scale + 1, (num_rows, dimension)) + offset
        for num_rows in (30, num_clusters)
    )
    result = find_nearest_centroids(vectors, centroids)
    expected = [
        find_nearest_centroid(vector, centroids.tolist()) for vector in vectors.tolist()
    ]
    assert (
        list(zip(result.centroid.tolist(), result.distance.tolist(), strict=True))
        == expected
    )


@pytest.mark.parametrize(
    "direction", [[1, 1, 1, 1], [1, -1, 1, -1]], ids=["by mean", "by deviation"]
)
def test_each_bound_prunes_distance_computations(direction):
    centroids = 10 * np.outer(np.arange(50), direction)
    result = find_nearest_centroids(centroids + [0, 0, 0, -1], centroids)
    assert result.centroid.tolist() == list(range(50))
    assert result.measured.mean() <= (1 if sum(direction) else 26)


def test_distance_raises_on_int64_overflow():
    with pytest.raises(OverflowError):
        find_nearest_centroids(np.array([[2**32, 0]]), np.array([[0, 0]]))


def test_handles_invalid_vectors_ties_and_skew(spark):
    rng = np.random.default_rng(0)
    valid_rows = [
        *enumerate(rng.integers(-3, 3, (200, 3)).tolist()),
        *[(7, [1, 1, 1])] * 100,
        (None, [0, -9, 2]),
    ]
    invalid_rows = [
        (300, None),
        (301, []),
        (302, [1, None, 3]),
        (303, [1, 2]),
        (304, [0] * 100_000),
    ]
    df = make_vector_df(spark, valid_rows + invalid_rows, pa.int32())
    expected = brute_force_centroids(valid_rows, 40, 2)
    for num_partitions in (1, 7):
        assert (
            fit_centroids(
                df.repartition(num_partitions), 3, clusters=40, rounds=2
            ).tolist()
            == expected
        )

    assigned_df = assign_clusters(df, np.array(expected))
    assert assigned_df.columns == df.columns
    assert collect_sorted_rows(
        assigned_df.select("vec_id", "cluster", "distance", "draw")
    ) == collect_sorted_rows(
        [
            (vec_id, *find_nearest_centroid(vector, expected), "extra")
            for vec_id, vector in valid_rows
        ]
        + [(vec_id, None, None, "extra") for vec_id, _ in invalid_rows]
    )


def test_refinement_resumes_from_fit_and_stops_at_convergence(spark):
    vectors = list(
        enumerate(np.random.default_rng(3).integers(-40, 40, (60, 2)).tolist())
    )
    df = make_vector_df(spark, [*vectors, (60, None)], pa.int32()).coalesce(2)
    initial = fit_centroids(df, 2, clusters=4, rounds=1)
    converged = brute_force_centroids(vectors, 4, 50)
    assert initial.tolist() != converged == brute_force_centroids(vectors, 4, 51)
    assert refine_centroids(df, initial, 1).tolist() == brute_force_centroids(
        vectors, 4, 2
    )
    assert refine_centroids(df, initial, 10**6).tolist() == converged
    assert refine_centroids(df.limit(0), initial, 3).tolist() == initial.tolist()


def test_cluster_ids_are_stable_when_corpus_changes(spark):
    updated_df = make_vector_df(spark, [[90, 3], [95, 4], [-2, -1]], pa.int64())
    refined = refine_centroids(updated_df, np.array([[100, 0], [0, 100], [0, 0]]), 3)
    assert refined.tolist() == [[92, 3], [0, 100], [-2, -1]]


def test_describe_clusters_reports_nearest_and_furthest_vectors(spark):
    vectors = [
        (5, [1, 0]),
        (4, [0, 1]),
        *[(7, [0, 3])] * 2,
        (8, [3, 0]),
        (None, [50, 52]),
        (9, None),
    ]
    assigned_df = assign_clusters(
        make_vector_df(spark, vectors, pa.int64()),
        np.array([[0, 0], [-99, 0], [50, 50]]),
    )
    assert collect_sorted_rows(describe_clusters(assigned_df)) == [
        (0, 5, 5.8, 9, 4, 7),
        (2, 1, 4, 4, None, None),
    ]
    assert describe_clusters(assigned_df.limit(0)).isEmpty()


def test_fewer_vectors_than_clusters(spark):
    assert (
        fit_centroids(make_vector_df(spark, [[-1, 2]] * 2, pa.int64()), 2).tolist()
        == [[-1, 2]] * 2
    )
    for vectors in ([], [None]):
        df = make_vector_df(spark, vectors, pa.int64())
        assert collect_sorted_rows(
            assign_clusters(df, fit_centroids(df, 2)).select("cluster")
        ) == [(None,)] * len(vectors)


def test_job_matches_brute_force(spark, tiny_dir, tmp_path):
    valid_rows = [
        (row["vec_id"], row["embedding"])
        for row in read_input_rows(tiny_dir, "embeddings")
    ]
    invalid_embeddings = [
        None,
        [0.5] * 63,
        *([0.5] * 63 + [last] for last in (None, math.nan, -math.inf)),
    ]
    ids, embeddings = zip(*valid_rows, *enumerate(invalid_embeddings, -9), strict=True)
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(embeddings, pa.list_(pa.float32()))}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")

    quantized_rows = [
        (vec_id, [math.floor(64 * x) for x in embedding])
        for vec_id, embedding in valid_rows
    ]
    centroids = brute_force_centroids(quantized_rows, 16, 3)
    inertia = Counter()
    assignments = [
        (vec_id, *find_nearest_centroid(vector, centroids))
        for vec_id, vector in quantized_rows
    ]
    for _, cluster, distance in assignments:
        inertia[cluster] += distance
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertia[row[1]], inertia.total(), digests[row[1]]) for row in assignments
    ]
    assert collect_sorted_rows(embedding_clusters(spark, str(tmp_path))) == sorted(
        expected
    )

    pq.write_table(table.slice(0, 0), tmp_path / "embeddings.parquet")
    assert embedding_clusters(spark, str(tmp_path)).collect() == []
