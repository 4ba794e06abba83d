"""Incrementally sync weather exports from the landing directory.

A file stream processes each path once, so it misses re-exported and deleted files. This module stores the lines of all
deliveries, so an hour falls back to its previous delivery when the latest one is removed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotcast.operators.latest import get_latest_records
from lotcast.plans.reports import report_skipped
from lotcast.plans.weather.files import (
    DELIVERY_ORDER,
    FILE_COLUMNS,
    read_weather_files,
    parse_weather_lines,
)
from lotcast.session import generate_run_dir
from lotcast.sources.followed import IncrementalLineStore

_STATION_HOUR_KEY = ("station_id", "ts")


class WeatherLineStore(IncrementalLineStore):
    """Incremental store backed by the ``weather_lines`` and ``weather_loaded_files`` tables in ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(
            spark,
            out_dir,
            "weather",
            (*FILE_COLUMNS, "line_no"),
            sort_by=_STATION_HOUR_KEY,
        )

    def parse(self, files: DataFrame) -> DataFrame:
        """Parse weather files. Only lines with a station ID and a timestamp in a study period are stored."""
        return parse_weather_lines(files).withColumn(
            "ts", expr("if(in_period AND station_id IS NOT NULL, ts, NULL)")
        )

    def hours(self) -> DataFrame:
        """Return the latest delivered line per station and hour, with its ``file_path``."""
        return get_latest_records(
            self.lines.rows(), _STATION_HOUR_KEY, DELIVERY_ORDER
        ).select(*FILE_COLUMNS, "file_path")


def weather_files_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest delivered line per station and hour, reading only new or modified files.

    ``data_dir`` may also be the landing directory itself. A redelivered file replaces all its earlier lines, and a
    deleted file's lines are removed. Maintains ``weather_lines`` and ``weather_loaded_files``, and reports the files
    that can't be loaded in ``weather_skipped_files``.
    """
    out_dir = out_dir or generate_run_dir(spark)
    store = WeatherLineStore(spark, out_dir)
    store.sync(read_weather_files(spark, data_dir))
    report_skipped(store.skipped_files(), f"{out_dir}/weather_skipped_files")
    return store.hours()
