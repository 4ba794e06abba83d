"""Distributed training that fits one model replica per shard and averages their parameters.

This is iterative parameter mixing (McDonald et al., 2010). Averaging uses a two-stage aggregation to bound the number
of replicas that any task or the driver receives at once.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotcast.session import repartition_across_cluster

_NUM_PARTIAL_MEANS = 64
_REPLICA_SCHEMA = "weight BIGINT, parameters BINARY"


def train_and_average_replicas(
    examples_df: DataFrame,
    num_shards: int,
    train_fn: Callable[[Iterator[pa.RecordBatch]], tuple[int, np.ndarray]],
) -> np.ndarray | None:
    """Run ``train_fn`` per ``shard`` and return the flattened weighted mean of the parameters, or None for no input."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(*train_fn(batches))

    replicas_df = (
        repartition_across_cluster(examples_df, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, _REPLICA_SCHEMA)
    )
    partial_means_df = replicas_df.repartition(
        min(math.isqrt(num_shards), _NUM_PARTIAL_MEANS)
    ).mapInArrow(_mean, _REPLICA_SCHEMA)
    for mean in _mean(partial_means_df.toArrow().to_batches()):
        return np.frombuffer(mean["parameters"][0].as_py()).astype(np.float32)
    return None


def _to_record_batch(weight: int, parameters: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"weight": [weight], "parameters": [parameters.astype(float).tobytes()]}
    )


def _mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total_weight, weighted_sum = 0, 0.0
    for batch in batches:
        for replica in batch.to_pylist():
            total_weight += replica["weight"]
            weighted_sum += replica["weight"] * np.frombuffer(replica["parameters"])
    if total_weight:
        yield _to_record_batch(total_weight, weighted_sum / total_weight)
