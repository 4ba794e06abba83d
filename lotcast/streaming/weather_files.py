"""Streaming ingestion of weather files from the landing directory."""

from pyspark.sql import DataFrame, SparkSession

from lotcast.plans.weather.files import (
    DELIVERY_ORDER,
    FILE_COLUMNS,
    IS_WEATHER_FILE,
    WEATHER_FILE_GLOB,
    get_valid_station_lines,
)
from lotcast.session import generate_run_dir
from lotcast.sources.landing import few_files_at_a_time, stream_landed_files
from lotcast.sources.merges import upsert
from lotcast.sources.partitions import by_month
from lotcast.sources.table import Table
from lotcast.streaming.batches import TableStream

_STATION_HOUR_KEYS = ("station_id", "ts")


def stream_landed_weather(files: DataFrame, out_dir: str) -> TableStream:
    """Build a stream that upserts the last delivered record per station and hour, skipping unreadable files.

    The table is partitioned by month to limit how much data each new file rewrites.
    """
    table = Table(
        files.sparkSession,
        f"{out_dir}/weather_landed",
        [by_month("ts")],
        sort_by=_STATION_HOUR_KEYS,
    )

    def upsert_batch(batch: DataFrame, _batch_no: int) -> None:
        with few_files_at_a_time(batch.sparkSession):
            upsert(
                table,
                get_valid_station_lines(batch),
                _STATION_HOUR_KEYS,
                DELIVERY_ORDER,
            )

    return TableStream(files.filter(IS_WEATHER_FILE), upsert_batch, table)


def weather_files_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest weather files into ``weather_landed`` as they arrive. Later deliveries overwrite earlier records.

    ``data_dir`` may also be the landing directory itself.
    """
    files = stream_landed_files(spark, data_dir, "weather", WEATHER_FILE_GLOB)
    return (
        stream_landed_weather(files, out_dir or generate_run_dir(spark))
        .run(every)
        .select(*FILE_COLUMNS, "file_path")
    )
