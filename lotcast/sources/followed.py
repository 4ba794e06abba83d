"""Incremental ingestion from a landing directory where files are added, overwritten and deleted.

``<area>_lines`` holds the parsed lines of all files, partitioned by landing date. ``<area>_loaded_files`` is a manifest
of the file versions they came from. Each run compares the manifest with the directory listing, reads only new versions,
and rewrites only the partitions in which files were added or removed.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lotcast.session import staged, temporary_staging
from lotcast.sources.landing import FIRST_LINE_NO
from lotcast.sources.merges import replace_by_keys
from lotcast.sources.partitions import partition_by_day
from lotcast.sources.table import Table

_FILE_KEY = ["file_path", "landed_at"]
_FILE_VERSION_KEY = [*_FILE_KEY, "length"]

# Status of a file version that is being loaded or removed, so its lines may or may not be in the table.
_PENDING = "pending"


class IncrementalLineStore(ABC):
    """The lines table and file manifest of one area in ``out_dir``. Each line stores its file key and ``columns``."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        area: str,
        columns: Sequence[str],
        sort_by: Sequence[str],
    ):
        self.columns = columns
        self.lines = Table(
            spark, f"{out_dir}/{area}_lines", [partition_by_day("landed_at")], sort_by
        )
        self.files = Table(spark, f"{out_dir}/{area}_loaded_files")

    @abstractmethod
    def parse(self, files: DataFrame) -> DataFrame:
        """Parse each file into at least one row with ``status`` and ``line_no``. Rows with null ``ts`` aren't stored."""

    def sync(self, files: DataFrame) -> None:
        """Synchronize the lines table with the given landed files. Nothing is written if they match the manifest.

        Added and removed versions are marked as pending before any lines are modified. If a run is interrupted, the
        next run can then delete their lines, even if the files have changed again.
        """
        self.lines.resume()
        self.files.resume()
        # A landed files table has no length column, and computing one would require reading every file.
        files = (
            files
            if "length" in files.columns
            else files.withColumn("length", lit(0).cast("long"))
        )
        with temporary_staging(files.sparkSession):
            current_df = files.select(*_FILE_VERSION_KEY, lit(True).alias("is_present"))
            empty_df = files.select(
                *_FILE_VERSION_KEY, lit(_PENDING).alias("status")
            ).limit(0)
            manifest_df = (
                self.files.read()
                if self.files.exists() and self.lines.exists()
                else empty_df
            )
            status = expr(
                f"if(is_present AND status IS NOT NULL, status, '{_PENDING}')"
            )
            versions_df = staged(
                manifest_df.join(current_df, _FILE_VERSION_KEY, "full").withColumn(
                    "status", status
                )
            )
            pending_df = versions_df.filter(col("status") == _PENDING)
            if pending_df.isEmpty() and self.lines.exists():
                return
            self.files.write(versions_df.drop("is_present"))
            loaded_df = self._replace_lines(files, pending_df)
            self.files.write(
                versions_df.filter(col("status") != _PENDING)
                .drop("is_present")
                .unionByName(loaded_df)
            )

    def skipped_files(self) -> DataFrame:
        """Return the ``file_path`` and ``status`` of files that exist but couldn't be loaded."""
        return (
            self.files.read().filter("status != 'loaded'").select("file_path", "status")
        )

    def _replace_lines(self, files: DataFrame, pending_df: DataFrame) -> DataFrame:
        """Replace the lines of pending file versions and return the status of each version that was read."""
        to_load_df = pending_df.filter("is_present").select(_FILE_VERSION_KEY)
        recent_df = files.filter(
            col("landed_at") >= to_load_df.agg(F.min("landed_at")).scalar()
        )
        parsed_df = self.parse(
            recent_df.join(to_load_df, _FILE_VERSION_KEY, "left_semi")
        )
        status = f"if(line_no = {FIRST_LINE_NO}, status, NULL) AS status"
        lines_df = staged(parsed_df.selectExpr(*_FILE_KEY, *self.columns, status))
        readings_df = lines_df.filter("ts IS NOT NULL").drop("status")
        if self.lines.exists():
            replace_by_keys(self.lines, pending_df.select(_FILE_KEY), readings_df)
        else:
            self.lines.write(readings_df)
        return to_load_df.join(
            lines_df.filter("status IS NOT NULL").select(*_FILE_KEY, "status"),
            _FILE_KEY,
        )
