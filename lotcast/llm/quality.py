"""Quality classification: a factorisation machine predicts the probability that a document is worth training on.

Pairwise interactions let the effect of a word, text statistic or metadata value depend on the others: a high symbol
ratio signals low quality in prose, but not in source code. See :mod:`~lotcast.llm.quality_features` for the features.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    lit,
    pmod,
    size,
    xxhash64,
)

from lotcast.llm.averaging import train_and_average_replicas
from lotcast.llm.blocks import block_udf, to_struct_array
from lotcast.llm.corpus import sanitize_text
from lotcast.llm.factorisation_machine import (
    BATCH_SIZE,
    FeatureRows,
    compute_shapley_values,
    predict_proba,
    train_adagrad,
    untrained,
)
from lotcast.llm.quality_features import (
    FEATURE_GROUP_OFFSETS,
    WORD_OFFSET,
    extract_quality_features,
)
from lotcast.session import staged, temporary_staging

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class QualitySettings:
    """Model size and training hyperparameters. The model takes ``4 * word_slots * (rank + 1)`` bytes and is broadcast.

    Training uses at most ``max_examples`` labelled IDs, sampled by hash. Their documents are partitioned into shards of
    about ``cells_per_shard`` non-zero features. In each of the ``rounds``, every shard trains a replica for at least
    ``min_updates`` batches, and the replicas are averaged.
    """

    word_slots: int = 1 << 15
    rank: int = 8
    max_examples: int = 50_000
    cells_per_shard: int = 2_000_000
    rounds: int = 3
    min_updates: int = 100
    learning_rate: float = 0.1
    l2_penalty: float = 0.05
    seed: int = 42


DEFAULT_QUALITY_SETTINGS = QualitySettings()


@dataclass(frozen=True)
class QualityModel:
    """Fitted model ``parameters`` and the names of the ``metadata`` columns used alongside the text."""

    parameters: np.ndarray
    metadata: tuple[str, ...]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    settings: QualitySettings = DEFAULT_QUALITY_SETTINGS,
) -> QualityModel:
    """Train on ``docs`` joined to ``labels`` on ``doc_id``, where ``quality`` is 1 (good) or 0 (bad).

    Each distinct value in ``metadata_cols``, including null, is a feature. The ID is only a join key, not a feature.
    Labels with a null ID or any other quality are ignored, and multiple labels for an ID are averaged. Duplicate rows
    count once. Without training data (e.g. empty tables), the model scores everything 0.5. No text is shuffled or
    collected, and sharding depends only on the data, so the model is reproducible on any cluster.
    """
    sampled_labels = (
        _average_labels(labels).orderBy(xxhash64("doc_id")).limit(settings.max_examples)
    )
    inputs = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        _hash_metadata(metadata_cols).alias("metadata"),
    )
    with temporary_staging(docs.sparkSession):
        examples = staged(
            _encode_examples(
                inputs.join(broadcast(sampled_labels), "doc_id"), settings.word_slots
            )
        )
        num_nonzeros = examples.agg(F.sum("size")).first()[0]
        parameters = untrained(
            WORD_OFFSET + settings.word_slots, settings.rank, settings.seed
        )
        if not num_nonzeros:
            return QualityModel(np.zeros_like(parameters), tuple(metadata_cols))
        num_shards = math.ceil(num_nonzeros / settings.cells_per_shard)
        for learning_rate in np.linspace(
            settings.learning_rate, 0, settings.rounds, endpoint=False
        ):
            parameters = _train_round(
                parameters, examples, num_shards, learning_rate, settings
            )
    return QualityModel(parameters, tuple(metadata_cols))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``quality_score``, the predicted probability of label 1. Other columns are unchanged.

    Every row, including duplicates and very long texts, is scored independently and without truncation, in linear time
    and without a shuffle. Null text is scored as empty text, on its statistics alone. Empty input gives empty output.
    """
    return docs.withColumn(
        "quality_score", _build_score_column(docs.sparkSession, model)
    )


def explain_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_reasons``, a struct of log-odds contributions from each statistic, the metadata and the words.

    Including ``constant``, the fields sum to the log odds of :func:`score_quality`, so the lowest one explains why a
    document was dropped. Each interaction is split equally between its two features. Rows and columns are handled as
    in :func:`score_quality`.
    """
    bc_params = docs.sparkSession.sparkContext.broadcast(model.parameters)

    def explain(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        rows = extract_quality_features(
            texts, metadata, len(bc_params.value) - WORD_OFFSET
        )
        group_ids = (
            np.searchsorted(
                list(FEATURE_GROUP_OFFSETS.values()), rows.feature, side="right"
            )
            - 1
        )
        text_ids = np.repeat(range(len(texts)), np.diff(rows.bounds))
        contributions = np.zeros((len(FEATURE_GROUP_OFFSETS), len(texts)))
        np.add.at(
            contributions,
            (group_ids, text_ids),
            compute_shapley_values(bc_params.value, rows),
        )
        return to_struct_array(
            **dict(zip(FEATURE_GROUP_OFFSETS, contributions, strict=True))
        )

    explain_udf = block_udf(
        explain, ", ".join(f"{name} DOUBLE" for name in FEATURE_GROUP_OFFSETS)
    )
    return docs.withColumn(
        "quality_reasons", explain_udf(sanitize_text(), _hash_metadata(model.metadata))
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows that score at least ``min_score`` in :func:`score_quality`. Duplicates and columns are preserved."""
    return docs.filter(_build_score_column(docs.sparkSession, model) >= min_score)


def build_threshold_report(scored_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Report what :func:`drop_low_quality` would keep at each ``min_score`` from 0 to 1, in steps of 0.01.

    ``scored_docs`` is the output of :func:`score_quality`, and ``labels`` should be held out from training.
    ``kept`` and ``kept_share`` cover all rows, including duplicates. ``kept_good`` and ``kept_bad`` count the retained
    labelled rows, giving the ``precision`` and ``recall`` of good documents. Labels are handled as in
    :func:`fit_quality`, and ratios with a zero denominator (e.g. for empty tables) are null. Only IDs and scores are
    shuffled, each pair once per task.
    """
    steps_sql = f"sequence(0, {_THRESHOLD_STEPS})"
    nearest_sql = f"int(rint(quality_score * {_THRESHOLD_STEPS}))"
    max_passing_step = F.expr(
        f"{nearest_sql} - int(quality_score < {nearest_sql} / {_THRESHOLD_STEPS}) AS step"
    )
    doc_counts = (
        scored_docs.groupBy("doc_id", max_passing_step)
        .count()
        .join(_average_labels(labels), "doc_id", "left")
    )
    all_steps = scored_docs.sparkSession.sql(f"SELECT explode({steps_sql}) AS step")
    metrics = {
        "kept": "count",
        "kept_good": "count * label",
        "kept_bad": "count * (1 - label)",
    }
    step_totals = (
        doc_counts.unionByName(all_steps, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in metrics.items()
            )
        )
    )
    # These unpartitioned windows only process one row per threshold.
    cumulative = step_totals.withColumns(
        {name: F.sum(name).over(Window.orderBy(desc("step"))) for name in metrics}
    )
    return cumulative.selectExpr(
        f"step / {_THRESHOLD_STEPS} AS min_score",
        *metrics,
        "try_divide(kept, max(kept) OVER ()) AS kept_share",
        "try_divide(kept_good, kept_good + kept_bad) AS precision",
        "try_divide(kept_good, max(kept_good) OVER ()) AS recall",
    )


def _average_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))


def _build_score_column(spark: SparkSession, model: QualityModel) -> Column:
    bc_params = spark.sparkContext.broadcast(model.parameters)

    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(
            predict_proba(
                bc_params.value,
                extract_quality_features(
                    texts, metadata, len(bc_params.value) - WORD_OFFSET
                ),
            )
        )

    return block_udf(score, "DOUBLE")(sanitize_text(), _hash_metadata(model.metadata))


def _hash_metadata(metadata_cols: Sequence[str]) -> Column:
    hashes = (
        xxhash64(lit(index), col(name).cast("string"))
        for index, name in enumerate(metadata_cols)
    )
    return array(*hashes).cast("ARRAY<BIGINT>")


def _encode_examples(labelled_docs: DataFrame, word_slots: int) -> DataFrame:
    """Encode each example as a hashed ``position``, ``label``, sparse features (``cells``) and their ``size``."""

    def encode(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        rows = extract_quality_features(texts, metadata, word_slots)
        return pa.ListArray.from_arrays(
            rows.bounds, to_struct_array(feature=rows.feature, value=rows.value)
        )

    features = block_udf(encode, "ARRAY<STRUCT<feature: INT, value: FLOAT>>")(
        "text", "metadata"
    ).alias("cells")
    example_hash = xxhash64("doc_id", "text", "metadata").alias("position")
    return labelled_docs.select(example_hash, "label", features).withColumn(
        "size", size("cells")
    )


def _train_round(
    parameters: np.ndarray,
    examples: DataFrame,
    num_shards: int,
    learning_rate: float,
    settings: QualitySettings,
) -> np.ndarray:
    bc_params = examples.sparkSession.sparkContext.broadcast(parameters)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray]:
        shard = _deduplicate_examples(batches)
        features = shard["cells"].combine_chunks()
        rows = FeatureRows(
            features.offsets.to_numpy(),
            *(field.to_numpy() for field in features.flatten().flatten()),
        )
        epochs = math.ceil(settings.min_updates / math.ceil(len(shard) / BATCH_SIZE))
        return len(shard), train_adagrad(
            bc_params.value,
            rows,
            shard["label"].to_numpy(),
            epochs,
            learning_rate,
            settings.l2_penalty,
        )

    mean_params = train_and_average_replicas(
        examples.withColumn("shard", pmod("position", lit(num_shards))),
        num_shards,
        train_shard,
    )
    bc_params.destroy()
    return mean_params.reshape(parameters.shape)


def _deduplicate_examples(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Deduplicate and sort by ``position``. Duplicates are dropped batch by batch so they can't inflate a shard."""
    seen, deduplicated = np.zeros(0, np.int64), []
    for batch in batches:
        positions, first_indices = np.unique(
            batch["position"].to_numpy(), return_index=True
        )
        deduplicated.append(batch.take(first_indices[~np.isin(positions, seen)]))
        seen = np.union1d(seen, positions)
    return pa.Table.from_batches(deduplicated).sort_by("position")
