"""Latest air quality values and grades per station, used as input for very short range forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from lotcast.functions.air_quality import GRADE_BOUNDS, grade
from lotcast.operators.columns import unpivot_measures
from lotcast.plans.air.series import clear_error_codes, parse_air_timestamps
from lotcast.schemas import AIR_MEASURES
from lotcast.session import generate_run_dir
from lotcast.sources.inputs import stream_input
from lotcast.sources.merges import upsert
from lotcast.sources.partitions import partition_by_value
from lotcast.sources.table import Table
from lotcast.streaming.batches import TableStream


def grade_readings(readings: DataFrame) -> DataFrame:
    """Return one graded row per reading and pollutant, dropping nulls and error codes."""
    cleaned = clear_error_codes(parse_air_timestamps(readings))
    unpivoted = unpivot_measures(
        cleaned, ["station_id", "reading_id", "ts"], AIR_MEASURES
    )
    grades = (
        when(col("measure_name") == name, grade("measured", bounds))
        for name, bounds in GRADE_BOUNDS.items()
    )
    return unpivoted.filter("measured IS NOT NULL").select(
        "station_id",
        "measure_name",
        "reading_id",
        "ts",
        "measured",
        coalesce(*grades).alias("grade"),
    )


def current_air(readings: DataFrame, out_dir: str) -> TableStream:
    """Build a stream that upserts the latest valid value per station and pollutant."""
    table = Table(
        readings.sparkSession,
        f"{out_dir}/current_air",
        [partition_by_value("measure_name")],
    )

    def upsert_batch(batch: DataFrame, _batch_no: int) -> None:
        upsert(table, batch, ["station_id", "measure_name"], ["ts", "reading_id"])

    return TableStream(grade_readings(readings), upsert_batch, table)


def air_current_grade_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``current_air`` with each station's latest values and grades from the live feed.

    Nulls and error codes never overwrite a valid value, even when they arrive as corrections.
    """
    return current_air(
        stream_input(spark, data_dir, "air_readings"),
        out_dir or generate_run_dir(spark),
    ).run(every)
