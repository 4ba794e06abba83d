"""Read input tables from a data directory using their declared schemas.

The table ``name`` resolves to the file or directory ``<data_dir>/<name>.parquet`` or ``<data_dir>/<name>.csv``, or to
a table published by another job at ``<data_dir>/<name>``.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lotcast.errors import MissingInputError
from lotcast.schemas import INPUT_SCHEMAS
from lotcast.sources import storage
from lotcast.sources.csv_handoff import read_csv
from lotcast.sources.publishing import OutputDirectory

# Spark config key for the maximum input bytes per streaming micro-batch.
BATCH_BYTES_SETTING = "spark.lotcast.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 8 << 30


def find_input(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of an input table, or ``None`` if it doesn't exist."""
    for path in (f"{data_dir}/{name}.parquet", f"{data_dir}/{name}.csv"):
        if storage.exists(spark, path):
            return path
    return (
        f"{data_dir}/{name}"
        if OutputDirectory(spark, f"{data_dir}/{name}").exists()
        else None
    )


def require_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table, raising ``MissingInputError`` if it doesn't exist."""
    path = find_input(spark, data_dir, name)
    if path is None:
        raise MissingInputError(
            f"The input table {name} is missing: expected {data_dir}/{name}.parquet."
        )
    return path


def fingerprint_inputs(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a short hash that changes whenever one of the input tables is overwritten or appended to."""
    tokens = " ".join(
        storage.get_change_token(spark, require_input_path(spark, data_dir, name))
        for name in names
    )
    return hashlib.sha256(tokens.encode()).hexdigest()[:16]


def list_input_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of an input table's current files without opening them."""
    files_df = spark.read.load(
        require_input_path(spark, data_dir, name),
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files_df.select("path", "length", "modificationTime")


def read_input(
    spark: SparkSession, data_dir: str, name: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read a required input table, optionally limited to a subset of the files from :func:`list_input_files`."""
    path = require_input_path(spark, data_dir, name)
    schema = INPUT_SCHEMAS[name]
    paths = [path] if files is None else list(files)
    if path.endswith(".csv") and paths:
        return read_csv(spark, paths, schema)
    # Set basePath to discover partition columns. Spark puts them last, so restore the declared column order.
    options = {} if storage.is_file(spark, path) else {"basePath": path}
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(*StructType.fromDDL(schema).names)
    )


def read_optional_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input table, returning an empty DataFrame if it doesn't exist."""
    if find_input(spark, data_dir, name) is None:
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet()
    return read_input(spark, data_dir, name)


def read_history(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the labelled slot history, deduplicated to one row per ``site_id`` and ``ts``.

    Rows for the same slot are exact duplicates. Pass ``columns`` to select only those and the key columns, which
    prunes the rest from the scan and the shuffle.
    """
    history_df = read_input(spark, data_dir, "slot_history")
    return (
        history_df if columns is None else history_df.select("site_id", "ts", *columns)
    ).distinct()


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that processes a backlog in size-limited micro-batches. An oversized file gets its own batch.

    Files of any age are included. By default, Spark would skip files more than a week older than the newest one.
    """
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a Parquet file stream."""
    path = f"{data_dir}/{name}.parquet"
    if not storage.exists(spark, path):
        raise MissingInputError(f"The feed {name} is missing: expected {path}.")
    reader = create_file_stream_reader(spark).schema(INPUT_SCHEMAS[name])
    # File streams require a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if storage.is_file(spark, path) else path
    )
