from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from lotcast.errors import LotcastError
from lotcast.llm.embedding_jobs import (
    Clustering,
    embedding_clusters,
    whitened_embeddings,
)
from lotcast.llm.jobs import document_quality
from lotcast.llm.quality import QualityModel
from lotcast.llm.saved_models import load_model, save_model
from tests.helpers import assert_rows_equal, collect_sorted_rows


def test_model_round_trips_exactly_and_load_rejects_wrong_type(spark, out_dir):
    save_model(spark, out_dir, Clustering(np.zeros((0, 64), np.int64)))
    assert load_model(spark, out_dir, Clustering).centroids.shape == (0, 64)
    model = QualityModel(
        np.random.default_rng(0).normal(size=(9, 70_000)).astype(np.float32).T,
        ("größe",),
    )
    save_model(spark, out_dir, model)
    loaded = load_model(spark, out_dir, QualityModel)
    assert loaded.metadata == model.metadata and loaded.parameters.dtype == np.float32
    assert np.array_equal(loaded.parameters, model.parameters)
    with pytest.raises(LotcastError, match="holds no Clustering"):
        load_model(spark, out_dir, Clustering)


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        (
            embedding_clusters,
            "embeddings",
            ["vec_id", "cluster", "distance", "centroid_sha256"],
        ),
        (whitened_embeddings, "embeddings", ["vec_id", "component", "whitened"]),
        (document_quality, "documents", ["doc_id", "score"]),
    ],
)
def test_saved_model_reproduces_results_on_input_subset(
    spark, tiny_dir, tmp_path, out_dir, job, table, columns
):
    original_conf = spark.conf.getAll
    full_result = collect_sorted_rows(job(spark, tiny_dir, out_dir).select(columns))
    subset = pq.read_table(f"{tiny_dir}/{table}.parquet").slice(5, 20)
    pq.write_table(subset, Path(tmp_path, f"{table}.parquet"))
    expected = [row for row in full_result if row[0] in subset[columns[0]].to_pylist()]
    assert_rows_equal(job(spark, str(tmp_path), out_dir).select(columns), expected)
    assert expected and spark.conf.getAll == original_conf
