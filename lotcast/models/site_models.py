"""A separate very-short-range forest for every site, all trained in one Spark job.

Every tree samples from all of its site's rows (at most 17,568 a year). A small site is trained in one task. A large
site's trees are distributed across several *shards*, each with a copy of the rows; sharding doesn't change the trees.
The models are stored as a table with one row per site and shard.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from lotcast.models import settings as forest_settings
from lotcast.models import trees
from lotcast.models.inputs import HORIZON_COLUMNS, stand_in
from lotcast.models.settings import SITE_FOREST_SETTINGS, ForestSettings
from lotcast.operators.joins import join_lookup
from lotcast.session import repartition_across_cluster

# Pickle the tree code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(forest_settings)
cloudpickle.register_pickle_by_value(trees)

SITE_COLUMNS = HORIZON_COLUMNS["vshort"]

# A site gets one shard per this many rows, which bounds rows * trees per task.
ROWS_PER_SHARD = 10_000

_TREE_SCHEMA = "site_id BIGINT, shard INT, tree_count INT, split_input ARRAY<INT>, value ARRAY<DOUBLE>, left_child ARRAY<INT>"


def _assemble_input_values() -> Column:
    values_sql = ", ".join(
        f"coalesce({column}, stand_ins[{index}])"
        for index, column in enumerate(SITE_COLUMNS)
    )
    flags_sql = "transform(holidays, name -> double(name <=> holiday_name))"
    return expr(f"concat(array({values_sql}), {flags_sql}) AS input_values")


def fit_site_models(
    rows: DataFrame,
    settings: ForestSettings = SITE_FOREST_SETTINGS,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Fit a model of ``parked`` for each site. ``row_no`` must number each site's ``rows`` from 1.

    Returns the trees of every site and shard, with the site's ordered ``inputs``, ``holidays`` and ``stand_ins``.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row_no")
        site_id, shard_no, shard_count = (
            shard[name][0].as_py() for name in ("site_id", "shard", "shard_count")
        )
        features = (
            shard["input_values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(shard.num_rows, -1)
        )
        tree_numbers = range(
            settings.trees * shard_no // shard_count,
            settings.trees * (shard_no + 1) // shard_count,
        )
        fitted_trees = trees.grow_trees(
            features, shard["parked"].to_numpy().astype(float), settings, tree_numbers
        )
        return pa.table(
            {
                "site_id": pa.array([site_id], pa.int64()),
                "shard": pa.array([shard_no], pa.int32()),
                "tree_count": pa.array([fitted_trees.tree_count], pa.int32()),
                "split_input": pa.array([fitted_trees.split_input.astype(np.int32)]),
                "value": pa.array([fitted_trees.value]),
                "left_child": pa.array([fitted_trees.left_child.astype(np.int32)]),
            }
        )

    layouts_df = rows.groupBy("site_id").agg(
        expr("sort_array(collect_set(nullif(holiday_name, ''))) AS holidays"),
        array(*map(stand_in, SITE_COLUMNS)).alias("stand_ins"),
        expr(
            f"int(least(ceil(count(*) / {rows_per_shard}), {settings.trees})) AS shard_count"
        ),
    )
    shard = expr("explode(sequence(0, shard_count - 1)) AS shard")
    train_df = join_lookup(rows, layouts_df, ["site_id"], "inner").select(
        "site_id", shard, "shard_count", "row_no", _assemble_input_values(), "parked"
    )
    trees_df = (
        repartition_across_cluster(train_df, "site_id", "shard")
        .groupBy("site_id", "shard")
        .applyInArrow(fit_shard, _TREE_SCHEMA)
    )
    feature_names_sql = f"concat(array{SITE_COLUMNS!r}, transform(holidays, name -> 'holiday=' || name)) AS inputs"
    return trees_df.join(
        layouts_df.selectExpr("site_id", feature_names_sql, "holidays", "stand_ins"),
        "site_id",
        "left",
    )


def predict_per_site(
    rows: DataFrame,
    models: DataFrame,
    keep: Sequence[str],
    rows_per_task: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return ``site_id``, the ``keep`` columns and ``predicted`` for the rows whose site has a model.

    A site's rows are scored in blocks based on ``row_no``, with the site's trees replicated to each block.
    """

    def score_block(block: pa.Table, shards: pa.Table) -> pa.Table:
        features = (
            block["input_values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(block.num_rows, -1)
        )
        shards = shards.sort_by("shard")
        forest = [
            trees.Trees(
                tree_count,
                *(
                    shards[name][index].values.to_numpy()
                    for name in trees.Trees._fields[1:]
                ),
            )
            for index, tree_count in enumerate(shards["tree_count"].to_pylist())
        ]
        predicted = np.hstack(
            [shard_trees.votes(features) for shard_trees in forest]
        ).mean(axis=1)
        return block.select(["site_id", *keep]).append_column(
            "predicted", pa.array(predicted)
        )

    with_block_df = rows.withColumn("block", expr(f"row_no DIV {rows_per_task}"))
    layouts_df = models.filter("shard = 0").select("site_id", "holidays", "stand_ins")
    features_df = join_lookup(with_block_df, layouts_df, ["site_id"], "inner").select(
        "site_id", "block", *keep, _assemble_input_values()
    )
    block_keys_df = with_block_df.selectExpr("site_id", "block AS wanted_by").distinct()
    replicated_models_df = models.select("site_id", "shard", *trees.Trees._fields).join(
        block_keys_df, "site_id"
    )
    return (
        repartition_across_cluster(features_df, "site_id", "block")
        .groupBy("site_id", "block")
        .cogroup(
            repartition_across_cluster(
                replicated_models_df, "site_id", "wanted_by"
            ).groupBy("site_id", "wanted_by")
        )
        .applyInArrow(
            score_block,
            rows.selectExpr("site_id", *keep, "double(NULL) AS predicted").schema,
        )
    )
