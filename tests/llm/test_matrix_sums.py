import numpy as np
import pytest
from pyspark.errors import PythonException

from lotcast.llm.matrix_sums import CHUNK_CELLS, aggregate_matrix
from lotcast.session import get_parallelism


def make_range_vectors(spark, num_rows, num_partitions):
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "array(id) AS vector"
    )


@pytest.mark.parametrize("number", [np.int64, np.float64])
def test_sums_full_empty_and_partial_chunks(spark, number):
    def accumulate(matrix, vectors):
        values = vectors.flatten().to_numpy()
        np.add.at(matrix, (values % 2 * 3, -values), values)

    vectors_df = make_range_vectors(spark, 300, 5)
    expected = np.zeros((4, CHUNK_CELLS + 7), number)
    accumulate(expected, vectors_df.toArrow()["vector"].combine_chunks())
    actual = aggregate_matrix(vectors_df, expected.shape, number, accumulate)
    assert actual.dtype == number and np.array_equal(actual, expected)
    assert not aggregate_matrix(
        vectors_df.limit(0), expected.shape, number, accumulate
    ).any()


def test_partial_matrix_count_is_capped_at_cluster_parallelism(spark):
    vectors_df = make_range_vectors(spark, 5_000, 10 * get_parallelism(spark))
    assert aggregate_matrix(
        vectors_df, (1, 1), np.int64, lambda matrix, _: matrix.fill(1)
    ) == get_parallelism(spark)


def test_sum_raises_on_int64_overflow(spark):
    with pytest.raises(PythonException, match="more than a BIGINT"):
        aggregate_matrix(
            make_range_vectors(spark, 2, 2),
            (1, 1),
            np.int64,
            lambda matrix, _: matrix.fill(3 << 61),
        )
