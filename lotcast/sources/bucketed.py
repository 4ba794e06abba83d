"""Tables that are bucketed and sorted by their join keys.

Joins on those keys shuffle only the other side. Spark reads bucketing information only from a catalog, so each table is
temporarily registered as an external table. The bucket spec is stored with the data files, so any session can read it.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lotcast.session import get_parallelism
from lotcast.sources import storage
from lotcast.sources.publishing import OutputDirectory


class BucketedTable(OutputDirectory):
    """A Parquet table with one sorted file per bucket. Other tools can read it as a plain Parquet directory."""

    def write(
        self,
        df: DataFrame,
        keys: Sequence[str],
        metadata: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the table, using one bucket per shuffle partition, and read it back."""
        draft_dir = self.new_draft()
        num_buckets = get_parallelism(self.spark)
        writer = (
            df.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys)
        )
        with _temporary_table_name(self.spark) as name:
            writer.saveAsTable(
                name, format="parquet", path=storage.qualify_path(self.spark, draft_dir)
            )
        self.publish(
            draft_dir,
            {
                **(metadata or {}),
                "schema": df.schema.toDDL(),
                "keys": list(keys),
                "buckets": num_buckets,
            },
        )
        return self.read()

    def read(self) -> DataFrame:
        """Read the table with its bucket spec, so Spark doesn't shuffle it for joins on the bucket keys."""
        metadata = self.notes()
        keys = ", ".join(metadata["keys"])
        location = (
            storage.qualify_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"""CREATE TABLE {name} ({metadata["schema"]}) USING parquet
                    CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {metadata["buckets"]} BUCKETS LOCATION '{location}'"""
            )
            return self.spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files and DataFrames remain usable."""
    name = f"lotcast_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
