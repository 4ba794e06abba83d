"""Store the labelled slots partitioned by year, and export them as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_date

from lotcast.schemas import INPUT_SCHEMAS
from lotcast.session import generate_run_dir
from lotcast.sources.csv_handoff import CsvExport
from lotcast.sources.inputs import read_history, read_input
from lotcast.sources.partitions import by_year
from lotcast.sources.table import Table


def get_yearly_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the labelled slots table, partitioned by year and sorted by site and timestamp."""
    return Table(
        spark,
        f"{out_dir}/slot_history",
        [by_year("ts")],
        sort_by=["site_id", "ts"],
        sort_across_files=True,
    )


def reload_year(table: Table, slots: DataFrame, year: int) -> None:
    """Overwrite one year's partition of ``table`` with that year's ``slots``, leaving other partitions untouched."""
    year_start = f"TIMESTAMP_NTZ '{year:04d}-01-01'"
    table.replace(
        [f"year_no={year}"],
        slots.filter(f"ts >= {year_start} AND ts < {year_start} + INTERVAL 1 YEAR"),
    )


def history_yearly_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Store the labelled slots partitioned by year, reload one year, and return a summary per site and year.

    The first run writes all of ``slot_history``. Every run reloads ``year``, which defaults to the latest in the input.
    """
    table = get_yearly_table(spark, out_dir or generate_run_dir(spark))
    slots = read_history(spark, data_dir)
    if not table.exists():
        table.write(slots)
    year = (
        year
        or read_input(spark, data_dir, "slot_history")
        .agg(F.year(F.max("ts")))
        .first()[0]
    )
    if year:
        reload_year(table, slots, year)
    return (
        table.read()
        .groupBy("site_id", "year_no")
        .agg(
            count("*").alias("row_count"),
            count_distinct(to_date("ts")).alias("day_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("parked").alias("parked_sum"),
        )
    )


def history_csv_handoff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the labelled slots as spreadsheet-compatible CSV files, and return the data read back from them.

    Writes ``history_csv``.
    """
    csv_export = CsvExport(spark, f"{out_dir or generate_run_dir(spark)}/history_csv")
    csv_export.write(read_history(spark, data_dir))
    return csv_export.read(INPUT_SCHEMAS["slot_history"])
