"""Corpus table readers and column expressions shared by all operators."""

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    translate,
    xxhash64,
)

from lotcast.session import staged
from lotcast.sources.inputs import require_input_path

# A word is a run of anything but ASCII controls, whitespace, punctuation and upper case. Texts are lower-cased first.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(require_input_path(spark, data_dir, name))


def use_small_batches(spark: SparkSession) -> list[str]:
    """Set batch sizes suited to text, unless the session already configures them. Return the config keys that were set.

    Spark's default Parquet and Arrow batch sizes assume short rows. Smaller batches bound executor memory usage when
    rows contain long texts.
    """
    unset_keys = [key for key in _SMALL_BATCH_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _SMALL_BATCH_CONF[key])
    return unset_keys


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`use_small_batches` to actions in this block, and restore the session config on exit."""
    applied_keys = use_small_batches(spark)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def text_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run eagerly under :func:`small_batches` and stage its result to shared storage."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with small_batches(spark):
            return staged(job(spark, *args, **kwargs))

    return wrapper


def sanitize_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced and nulls converted to empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_key() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(sanitize_text())


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters only, so results don't depend on the Unicode version or locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_struct_fields(df: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Add the named struct fields as columns. Spark evaluates a Python UDF shared by the fields only once."""
    return df.withColumns({name: struct_col[name] for name in names})
