"""Spark session setup and helpers for staging, parallelism and scoped caching."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from lotcast.errors import LotcastError
from lotcast.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Staging directories created so far in the innermost ``temporary_staging`` block.
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def create_session_builder(app_name: str = "lotcast") -> SparkSession.Builder:
    """Create a builder with the recommended settings. Master and resource sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise LotcastError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lotcast-"))
    return context.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this Spark application's subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/lotcast/{spark.sparkContext.applicationId}"


def generate_run_dir(spark: SparkSession) -> str:
    """Generate a unique path in the shared directory, for scratch data or jobs without an output directory."""
    return f"{get_application_dir(spark)}/run-{uuid.uuid4().hex}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cluster(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition across the cluster, by ``keys`` or round-robin, before work that is expensive for its input size.

    Adaptive query execution sizes tasks by input bytes, so it would coalesce these rows into too few partitions.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def staged(df: DataFrame, keep: bool = False) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back. The copy survives executor loss.

    Inside :func:`temporary_staging`, the copy is deleted when the block exits unless ``keep`` is set.
    """
    spark = df.sparkSession
    path = generate_run_dir(spark)
    if not keep:
        _temporary_folders.get([]).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the data staged in this block. Results needed later must be written before it exits."""
    staging_dirs = []
    token = _temporary_folders.set(staging_dirs)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for staging_dir in staging_dirs:
            storage.delete_directory(spark, staging_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    heap_bytes_per_action: int = 1,
) -> list[Result]:
    """Run one Spark action per item concurrently, to use cores that would otherwise be idle.

    Concurrency is capped at the driver's maximum heap size divided by ``heap_bytes_per_action``.
    """
    items, max_concurrency = (
        list(items),
        spark._jvm.Runtime.getRuntime().maxMemory() // heap_bytes_per_action,
    )
    with ThreadPoolExecutor(
        max_workers=max(min(len(items), max_concurrency), 1)
    ) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, action: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run a Spark action in a background thread and yield its future. Wait for the action to finish on exit."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )
        yield future
        future.result()


def stage_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently, giving downstream joins a small plan and accurate size statistics."""
    return run_concurrently(dfs[0].sparkSession, staged, dfs)
