"""Distributed random forest training on large historical datasets, with one Spark job per tree level.

The algorithm follows Spark ML: binned features, a Poisson bootstrap of all rows for each tree, and splits that maximize
variance reduction. Each task builds partial histograms from its rows, a shuffle sums them by tree, and only the chosen
splits are collected. The result is a standard Spark ML model. Four optimizations make training cheaper:

- Each row takes one byte per column.
- All holiday flags are aggregated as a single column.
- Histograms are built only for the smaller of two sibling nodes.
- Work on common nodes is shared between trees, including those of other forests trained on the same rows.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit, pmod, xxhash64

from lotcast.models import histograms
from lotcast.models import settings as forest_settings
from lotcast.models.flat_forest import FlatForest
from lotcast.models.histograms import LEAF, NODE_DTYPE, Bins, Block
from lotcast.models.settings import ForestSettings
from lotcast.session import cached, generate_run_dir, staged, temporary_staging
from lotcast.sources import storage

# Pickle the histogram code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(forest_settings)
cloudpickle.register_pickle_by_value(histograms)

# Sized so that a block fits in the CPU cache and a task's blocks take about 60 MB.
ROWS_PER_BLOCK = 32_000
MAX_BLOCKS_PER_TASK = 64

# Number of binned rows (about 25 MB) a task buffers before flushing them as one chunk per block.
ROWS_PER_DEAL = 500_000

# As in Spark ML, bin boundaries are quantiles of a sample. All rows are then binned and used for training.
BINNING_SAMPLE_ROWS = 50_000

_TREE_KEY = ("tree_no", "forest_no")


class Forest(NamedTuple):
    """Trained trees and the feature bins that their splits refer to."""

    trees: list[np.ndarray]
    bins: Bins

    def as_model(
        self, spark: SparkSession, learner: RandomForestRegressor
    ) -> tuple[RandomForestRegressionModel, FlatForest]:
        """Convert to a Spark ML model with the ``learner``'s parameters, plus a :class:`FlatForest` for scoring.

        Trees are truncated to the ``learner``'s maximum depth. Splits don't depend on deeper ones, so this is
        equivalent to training to that depth. Spark ML can only load pretrained trees from a saved model.
        """
        params = {
            param.name: value for param, value in learner.extractParamMap().items()
        }
        meta = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": learner.uid,
            "defaultParamMap": {},
        }
        sizes = {
            "numFeatures": len(self.bins.bounds) + self.bins.flags,
            "numTrees": len(self.trees),
        }
        forest_meta = {
            "class": "org.apache.spark.ml.regression.RandomForestRegressionModel",
            "paramMap": params,
        }
        tree_meta = {
            "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
            "paramMap": {},
        }
        nodes = pa.concat_tables(
            self._nodes(tree_no, learner.getMaxDepth())
            for tree_no in range(len(self.trees))
        )

        path = generate_run_dir(spark)
        spark.range(0, 1, 1, 1).select(
            lit(json.dumps(forest_meta | meta | sizes))
        ).write.text(f"{path}/metadata")
        spark.range(0, len(self.trees), 1, 1).select(
            expr("int(id) AS treeID"),
            lit(json.dumps(tree_meta | meta)).alias("metadata"),
            expr("1D AS weights"),
        ).write.parquet(f"{path}/treesMetadata")
        split_expr = "struct(input AS featureIndex, array(threshold) AS leftCategoriesOrThreshold, -1 AS numCategories)"
        # Split selection doesn't need squared labels, so node impurity (variance) is unknown. Predictions don't use it.
        node_expr = f"""struct(id, total / greatest(size, 1) AS prediction, double('NaN') AS impurity,
            array(size, total, double('NaN')) AS impurityStats, bigint(size) AS rawCount, gain, child AS leftChild,
            if(child = {LEAF}, {LEAF}, child + 1) AS rightChild, {split_expr} AS split) AS nodeData"""
        spark.createDataFrame(nodes).selectExpr("treeID", "inline(nodes)").selectExpr(
            "treeID", node_expr
        ).write.parquet(f"{path}/data")
        model = RandomForestRegressionModel.read().session(spark).load(path)
        flat_forest = FlatForest.of(spark.read.parquet(f"{path}/data"))
        storage.delete_directory(spark, path)
        return model, flat_forest

    def _nodes(self, number: int, max_depth: int) -> pa.Table:
        tree = self.trees[number][self.trees[number]["depth"] <= max_depth]
        is_leaf = (tree["left"] == LEAF) | (tree["depth"] == max_depth)
        fields = {
            "id": np.arange(len(tree), dtype=np.int32),
            "size": tree["size"].copy(),
            "total": tree["total"].copy(),
            "gain": np.where(is_leaf, -1, tree["gain"]),
            "child": np.where(is_leaf, LEAF, tree["left"]),
            "input": np.where(is_leaf, LEAF, self.bins.inputs[tree["cell"]]).astype(
                np.int32
            ),
            "threshold": self.bins.thresholds[tree["cell"]],
        }
        nodes = pa.ListArray.from_arrays(
            [0, len(tree)], pa.record_batch(fields).to_struct_array()
        )
        return pa.table({"treeID": pa.array([number], pa.int32()), "nodes": nodes})


def grow_forest(
    examples: DataFrame,
    inputs: Sequence[Sequence[str]],
    flags: int,
    row_count: int,
    settings: ForestSettings,
    min_gain: float,
) -> list[Forest]:
    """Train forests to predict ``parked`` from ``row_count`` examples that are unique by ``site_id`` and ``ts``.

    Returns one forest per list of feature columns in ``inputs``, each the same as if it were trained separately. The
    columns must be non-null doubles. They are followed by ``flags`` one-hot features, where ``flag_no`` is the index of
    the one that is set, or null if none is. The trees are independent of the cluster and of the input partitioning.
    """
    spark = examples.sparkSession
    columns = list(dict.fromkeys(name for names in inputs for name in names))
    is_sampled = (
        pmod(xxhash64(lit(settings.seed), "site_id", "ts"), lit(row_count))
        < BINNING_SAMPLE_ROWS
    )
    sample = examples.filter(is_sampled).select(*columns).toArrow()
    bins = Bins(
        [
            _compute_bin_bounds(values.to_numpy(), settings.max_bins)
            for values in sample.columns
        ],
        flags,
    )
    feature_sets = [[columns.index(name) for name in names] for names in inputs]

    root = histograms.create_leaves(np.zeros(1, complex), 0)
    forests = [
        Forest([root] * settings.trees, bins.of(features)) for features in feature_sets
    ]
    active_trees = {
        (i, j): root for i in range(settings.trees) for j in range(len(feature_sets))
    }
    parents = None
    with cached(
        _build_blocks(examples, columns, bins, row_count)
    ) as blocks_df, temporary_staging(spark):
        while active_trees:
            trees_bc = spark.sparkContext.broadcast(active_trees)
            level_df = staged(
                _grow_next_level(
                    blocks_df, parents, trees_bc, bins, feature_sets, settings, min_gain
                )
            )
            active_trees, parents = {}, level_df.filter("sums IS NOT NULL").select(
                *_TREE_KEY, "sums"
            )
            for tree_no, forest_no, nodes, is_active in level_df.select(
                *_TREE_KEY, "nodes", "goes_on"
            ).collect():
                forests[forest_no].trees[tree_no] = tree = np.frombuffer(
                    nodes, NODE_DTYPE
                )
                if is_active:
                    active_trees[tree_no, forest_no] = tree
            trees_bc.destroy()
    return forests


def _compute_bin_bounds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints of adjacent distinct values: all if they fit ``max_bins``, else those nearest the quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    bounds = []
    for midpoint, cumulative_count in zip(
        midpoints, counts.cumsum()[:-1] + counts[1:] / 2, strict=True
    ):
        if cumulative_count > (len(bounds) + 1) * len(values) / max_bins:
            bounds.append(midpoint)
    return np.array(bounds)


def _get_bin_dtype(bins: Bins) -> np.dtype:
    return np.min_scalar_type(max(bins.widths))


def _build_blocks(
    examples: DataFrame, columns: Sequence[str], bins: Bins, row_count: int
) -> DataFrame:
    """Hash-partition the examples evenly into blocks, returning one row per :class:`Block`.

    Block assignment and row order are determined by the row keys. Rows are binned map-side and shuffled in chunks.
    """
    keys = [("site_id", "i8"), ("ts", "i8")]
    flush_threshold = ROWS_PER_DEAL
    dtype = np.dtype(
        [
            *keys,
            ("label", "f8"),
            ("block_no", "i4"),
            ("codes", _get_bin_dtype(bins), (len(bins.widths),)),
        ]
    )

    def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.empty(len(batch), dtype)
        for name, _ in keys:
            rows[name] = (
                batch[name]
                .cast(pa.int64())
                .fill_null(np.iinfo(np.int64).max)
                .to_numpy()
            )
        rows["label"], rows["block_no"] = (
            batch["parked"].to_numpy(),
            batch["block_no"].to_numpy(),
        )
        features = (
            batch["numbers"].flatten().to_numpy().reshape(len(batch), len(columns))
        )
        for feature_idx, bounds in enumerate(bins.bounds):
            rows["codes"][:, feature_idx] = bounds.searchsorted(
                features[:, feature_idx]
            )
        rows["codes"][:, -1] = batch["flag_no"].fill_null(bins.flags).to_numpy()
        return rows

    def concat_chunks(chunks: Iterable[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(chunks), dtype)

    def split_by_block(rows: np.ndarray) -> pa.RecordBatch:
        rows = rows.take(rows["block_no"].argsort())
        block_nos, starts = np.unique(rows["block_no"], return_index=True)
        return pa.record_batch(
            {
                "block_no": block_nos,
                "rows": [chunk.tobytes() for chunk in np.split(rows, starts[1:])],
            }
        )

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in batches:
            buffer.append(bin_batch(batch).tobytes())
            if (num_buffered := num_buffered + len(batch)) >= flush_threshold:
                yield split_by_block(concat_chunks(buffer))
                buffer, num_buffered = [], 0
        if num_buffered:
            yield split_by_block(concat_chunks(buffer))

    def assemble_block(group: pa.Table) -> pa.Table:
        rows = concat_chunks(group["rows"].to_pylist())
        rows = rows.take(np.lexsort([rows["ts"], rows["site_id"]]))
        codes = rows["codes"].T.tobytes()
        labels = rows["label"].tobytes()
        return pa.table(
            {"block_no": group["block_no"][:1], "codes": [codes], "labels": [labels]}
        )

    num_blocks = math.ceil(row_count / ROWS_PER_BLOCK)
    cores = examples.sparkSession.sparkContext.defaultParallelism
    # Each task emits one histogram per tree regardless of its row count, so use only enough tasks to fill the cores.
    num_tasks = min(
        num_blocks, cores * math.ceil(num_blocks / (cores * MAX_BLOCKS_PER_TASK))
    )
    block_no = (
        pmod(xxhash64("site_id", "ts"), lit(num_blocks)).cast("int").alias("block_no")
    )
    # A single array column transfers to Python faster than separate columns.
    keyed_df = examples.select(
        "site_id", "ts", "parked", "flag_no", block_no, array(*columns).alias("numbers")
    )
    chunks_df = keyed_df.mapInArrow(
        bin_partition, "block_no INT, rows BINARY"
    ).repartitionById(num_tasks, "block_no")
    return chunks_df.groupBy("block_no").applyInArrow(
        assemble_block, "block_no INT, codes BINARY, labels BINARY"
    )


def _grow_next_level(
    blocks_df: DataFrame,
    parents: DataFrame | None,
    trees: Broadcast,
    bins: Bins,
    feature_sets: Sequence[Sequence[int]],
    settings: ForestSettings,
    min_gain: float,
) -> DataFrame:
    """Split the deepest level of each tree, returning one row per tree with its updated ``nodes``.

    If a tree can grow further (``goes_on``), ``sums`` holds the histograms of its split nodes. Histograms are built
    over all ``bins``, but each forest's trees and sums cover only its own columns in ``feature_sets``.
    """
    bin_dtype = _get_bin_dtype(bins)
    forest_cells = [bins.cells_of(features) for features in feature_sets]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [
            Block(
                block_no,
                np.frombuffer(codes, bin_dtype).reshape(len(bins.widths), -1),
                np.frombuffer(labels),
            )
            for batch in batches
            for block_no, codes, labels in zip(*batch.to_pydict().values(), strict=True)
        ]
        remapped_trees = {key: tree.copy() for key, tree in trees.value.items()}
        for (_, forest_no), tree in remapped_trees.items():
            tree["cell"] = forest_cells[forest_no][tree["cell"]]
        for (tree_no, forest_no), sums in histograms.build_forest_histograms(
            remapped_trees, blocks, bins, settings.seed
        ):
            packed = histograms.pack_histogram(
                sums
                if len(feature_sets) == 1
                else sums.T.take(forest_cells[forest_no], axis=1).T
            )
            key = {"tree_no": [tree_no], "forest_no": [forest_no]}
            yield pa.record_batch(key | {"sums": [packed], "is_parent": [False]})

    def split_nodes(group: pa.Table) -> pa.Table:
        tree_no = group["tree_no"][0].as_py()
        forest_no = group["forest_no"][0].as_py()
        tree = trees.value[tree_no, forest_no]
        tree_bins = bins.of(feature_sets[forest_no])
        partials = {}
        for packed, is_parent in zip(
            group["sums"], group["is_parent"].to_pylist(), strict=True
        ):
            partials.setdefault(is_parent, []).append(packed.as_py())
        sums = {
            is_parent: histograms.sum_packed_histograms(hists, tree, tree_bins)
            for is_parent, hists in partials.items()
        }
        new_tree, parent_sums = histograms.split_level(
            tree, tree_no, sums[False], sums.get(True), tree_bins, settings, min_gain
        )
        is_active = (
            len(new_tree) > len(tree)
            and int(new_tree["depth"][-1]) < settings.max_depth
        )
        packed = pa.array(
            [histograms.pack_histogram(parent_sums) if is_active else None], pa.binary()
        )
        key = {"tree_no": [tree_no], "forest_no": [forest_no]}
        return pa.table(
            key
            | {"nodes": [new_tree.tobytes()], "goes_on": [is_active], "sums": packed}
        )

    hist_df = blocks_df.mapInArrow(
        build_histograms,
        "tree_no BIGINT, forest_no BIGINT, sums BINARY, is_parent BOOLEAN",
    )
    if parents is not None:
        hist_df = hist_df.unionByName(parents.withColumn("is_parent", lit(True)))
    num_tasks = min(
        blocks_df.sparkSession.sparkContext.defaultParallelism, settings.trees
    )
    by_tree = hist_df.repartition(num_tasks, *_TREE_KEY).groupBy(*_TREE_KEY)
    return by_tree.applyInArrow(
        split_nodes,
        "tree_no BIGINT, forest_no BIGINT, nodes BINARY, goes_on BOOLEAN, sums BINARY",
    )
