"""Incrementally ingest air quality exports from the landing directory.

Districts are matched at read time, so adding a site does not require reparsing any files.
"""

from pyspark.sql import DataFrame, SparkSession

from lotcast.plans.air.files import (
    parse_air_lines,
    match_readings_to_districts,
    read_air_files,
)
from lotcast.plans.reports import report_skipped
from lotcast.schemas import AIR_MEASURES
from lotcast.session import generate_run_dir
from lotcast.sources.followed import IncrementalLineStore
from lotcast.sources.inputs import read_input

_READING_COLUMNS = ("station_name", "ts", *AIR_MEASURES)


class AirLineStore(IncrementalLineStore):
    """Incremental store backed by the ``air_lines`` and ``air_loaded_files`` tables in ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(
            spark, out_dir, "air", _READING_COLUMNS, sort_by=["station_name", "ts"]
        )

    def parse(self, files: DataFrame) -> DataFrame:
        """Parse the files, keeping every line that has a timestamp."""
        return parse_air_lines(files)

    def of_districts(self, sites: DataFrame) -> DataFrame:
        """Return one row per stored line and site district matching its station, including ``file_path``."""
        return match_readings_to_districts(self.lines.rows(), sites).select(
            "district", *_READING_COLUMNS, "file_path"
        )


def air_files_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Return the ``air_files_merge`` rows with their source paths, reading only new or modified files.

    A redelivered file replaces all its earlier lines, and lines from deleted files are removed. Maintains
    ``air_lines`` and ``air_loaded_files``, and reports files that can't be loaded in ``air_skipped_files``.
    """
    out_dir = out_dir or generate_run_dir(spark)
    store = AirLineStore(spark, out_dir)
    store.sync(read_air_files(spark, landing_dir or data_dir))
    report_skipped(store.skipped_files(), f"{out_dir}/air_skipped_files")
    return store.of_districts(read_input(spark, data_dir, "sites"))
