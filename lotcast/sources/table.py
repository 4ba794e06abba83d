"""Output tables: standard partitioned Parquet directories, written to a staging path and then published."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lotcast.errors import LotcastError
from lotcast.functions.clock import to_timestamp_literal
from lotcast.sources import storage
from lotcast.sources.partitions import PartitionColumn
from lotcast.sources.publishing import OutputDirectory

Observer = Callable[[DataFrame], DataFrame]


class Table(OutputDirectory):
    """A Parquet table that can be read with ``spark.read.parquet(path)``.

    Large partitions are written by multiple tasks, and each file is sorted by ``sort_by``. With
    ``sort_across_files`` the order also holds across files, at the cost of an extra pass for range partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[PartitionColumn] = (),
        sort_by: Sequence[str] = (),
        sort_across_files: bool = False,
    ):
        super().__init__(spark, path)
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self.sort_across_files = sort_across_files
        self._formulas = {
            column.name: column.of(column.source) for column in partition_by
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table with its partition columns. If ``partitions`` is given, only those directories are listed."""
        reader = self.spark.read.schema(
            StructType.fromJson(self.notes()["schema"])
        ).option("basePath", self.path)
        paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{partition}" for partition in partitions]
        )
        return reader.parquet(
            *(path for path in paths if storage.exists(self.spark, path))
        )

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but return only the columns of the DataFrame that was written."""
        return self.read(partitions).select(*self.notes()["columns"])

    def between(
        self, start_ts: datetime, end_ts: datetime, **filters: object
    ) -> DataFrame:
        """Read an inclusive time range from a time-partitioned table, using partition pruning.

        ``filters`` are equality filters by column name. Partitions derived from those columns are pruned too.
        """
        period = self.partition_by[0]
        start = to_timestamp_literal(start_ts)
        end = to_timestamp_literal(end_ts)
        period_predicate = (
            f"{period.name} BETWEEN {period.of(start)} AND {period.of(end)}"
        )
        df = self.read().filter(
            f"{period_predicate} AND {period.source} BETWEEN {start} AND {end}"
        )
        for name, value in filters.items():
            df = df.filter(F.col(name) == lit(value).try_cast(df.schema[name].dataType))
        # Spark's constant propagation reduces each of these predicates to a filter on the partition column alone.
        predicates = [
            f"{col.name} = {col.of(col.source)}"
            for col in self.partition_by
            if col.source in filters
        ]
        return df.filter(" AND ".join(predicates) or "true")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition paths for the rows of ``df``, relative to the table root."""
        segments = ", ".join(
            f"concat('{name}=', {expr})" for name, expr in self._formulas.items()
        )
        return [
            row[0]
            for row in df.selectExpr(f"concat_ws('/', {segments})").distinct().collect()
        ]

    def write(
        self,
        df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
        observe: Observer | None = None,
        audit: Callable[[str], None] | None = None,
    ) -> DataFrame:
        """Overwrite the whole table and return the stored rows.

        ``observe`` can attach metrics to the DataFrame. It applies in the write stage, so each row counts exactly once.
        ``audit`` receives the staging path once it is written. If it raises, the table is left unchanged.
        """
        staging_path, schema = self._write_draft(df, observe)
        if audit:
            audit(staging_path)
        layout = {
            "schema": schema.jsonValue(),
            "columns": df.columns,
            "partition_by": self._formulas,
        }
        self.publish(staging_path, {**(metadata or {}), **layout})
        return self.rows()

    def replace(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``. Every row must belong to one of them, and some may end up empty."""
        self._check_layout()
        staging_path, _ = self._write_draft(df)
        written = storage.glob_paths(
            self.spark, staging_path, "/".join(f"{name}=*" for name in self._formulas)
        )
        if unexpected := set(written) - set(partitions):
            raise LotcastError(
                f"Rows for {self.path} lie in {min(unexpected)}, which isn't being replaced."
            )
        self.swap_in(staging_path, partitions)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. An empty DataFrame leaves a published table unchanged."""
        self.resume()
        if not self.exists():
            self.write(df)
            return
        self._check_layout()
        staging_path, _ = self._write_draft(df)
        if files := storage.glob_paths(
            self.spark, staging_path, "*/" * len(self.partition_by) + "part-*"
        ):
            self.swap_in(staging_path, files)

    def _check_layout(self) -> None:
        if list(self.notes()["partition_by"].items()) != list(self._formulas.items()):
            raise LotcastError(
                f"{self.path} is partitioned in another way; write it anew as a whole."
            )

    def _write_draft(
        self, df: DataFrame, observe: Observer | None = None
    ) -> tuple[str, StructType]:
        staging_path = self.new_draft()
        keys = list(self._formulas)
        if keys:
            df = df.withColumns({key: F.expr(self._formulas[key]) for key in keys})
            sort_cols = (*keys, *self.sort_by)
            df = (
                df.repartitionByRange(*sort_cols)
                if self.sort_across_files
                else df.hint("rebalance", *keys)
            )
        df = observe(df) if observe else df
        (
            df.sortWithinPartitions(*keys, *self.sort_by) if keys else df
        ).write.partitionBy(keys).parquet(staging_path)
        return staging_path, df.schema
