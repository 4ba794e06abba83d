"""Ingest the weather service's exports, which come in two encodings and with columns in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.errors import MissingInputError
from lotcast.functions.clock import parse_timestamp
from lotcast.functions.csv_text import field_at_sql, parse_number
from lotcast.functions.periods import in_periods
from lotcast.operators.columns import with_columns_evaluated_once
from lotcast.operators.latest import get_latest_records
from lotcast.plans.reports import report_skipped, write_with_null_report
from lotcast.plans.weather.series import PRECIPITATION, rounded_slots
from lotcast.session import generate_run_dir, staged
from lotcast.sources.landing import (
    explode_data_lines,
    few_files_at_a_time,
    file_texts,
    line_hash,
    read_landed_files,
    skipped_file_column,
    split_header,
)
from lotcast.sources.table import Table

# The exact header and the type of each column, and the encodings in the order in which they are tried.
FILE_COLUMNS = {
    "station_id": ("지점", "BIGINT"),
    "ts": ("일시", "TIMESTAMP_NTZ"),
    "temp_c": ("기온(°C)", "DOUBLE"),
    "rainfall_mm": ("강수량(mm)", "DOUBLE"),
    "wind_speed": ("풍속(m/s)", "DOUBLE"),
    "humidity": ("습도(%)", "INT"),
    "snowfall_cm": ("적설(cm)", "DOUBLE"),
}
ENCODINGS = ("cp949", "utf-8")

WEATHER_FILE_GLOB = "weather_*.csv"
IS_WEATHER_FILE = r"file_path RLIKE r'^weather/weather_[^/]*\.csv\z'"

# Sort key for deduplicating lines per station and hour; the highest value is the latest delivery.
DELIVERY_ORDER = ("landed_at", "file_path", "line_no")


def read_weather_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the weather files in a data or landing directory. Raise ``MissingInputError`` if there are none."""
    files = read_landed_files(spark, source_dir, "weather").filter(IS_WEATHER_FILE)
    if files.isEmpty():
        raise MissingInputError(
            f"No file weather/weather_*.csv has landed in {source_dir}."
        )
    return files


def parse_weather_files(files: DataFrame) -> DataFrame:
    """Parse each file into ``status``, ``encoding_name``, every ``<column>_position`` (0 if missing) and ``body``.

    The status is ``ignored`` (not ``weather/weather_*.csv``), ``unreadable`` (empty or in an unsupported encoding) or
    ``loaded``.
    """
    status_sql = f"CASE WHEN NOT {IS_WEATHER_FILE} THEN 'ignored' WHEN header IS NULL THEN 'unreadable' ELSE 'loaded' END"
    return split_header(file_texts(files, IS_WEATHER_FILE, ENCODINGS)).selectExpr(
        "file_path",
        "landed_at",
        "first_byte",
        f"{status_sql} AS status",
        "encoding_name",
        *(
            f"array_position(header, '{header}') AS {column}_position"
            for column, (header, _) in FILE_COLUMNS.items()
        ),
        "body",
    )


def parse_weather_lines(files: DataFrame) -> DataFrame:
    """Parse landed weather files into one row per line, keeping the file-level columns.

    Every file yields at least one row. ``is_data`` flags actual data lines, and ``in_period`` flags those with a valid
    timestamp in a study period.
    """
    field_exprs = {
        column: field_at_sql("fields", f"{column}_position") for column in FILE_COLUMNS
    }
    ts = parse_timestamp(field_exprs.pop("ts"), allow_seconds=True)
    numeric_columns = {
        column: parse_number(expr, FILE_COLUMNS[column][1])
        for column, expr in field_exprs.items()
    }
    lines = with_columns_evaluated_once(
        explode_data_lines(parse_weather_files(files)), {"ts": ts}
    )
    return lines.withColumns(
        {
            **numeric_columns,
            "is_data": F.expr("fields IS NOT NULL"),
            "in_period": in_periods(),
        }
    )


def get_valid_station_lines(files: DataFrame) -> DataFrame:
    """Return lines with a station ID and a timestamp in a study period, including the :data:`DELIVERY_ORDER` columns."""
    return (
        parse_weather_lines(files)
        .filter("in_period AND station_id IS NOT NULL")
        .select(*FILE_COLUMNS, *DELIVERY_ORDER)
    )


def build_landed_weather_slots(
    files: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Build each station's half-hourly series from the latest delivered line for each hour.

    If ``days`` (``station_id``, ``slot_date``) is given, generate slots only for the weeks containing those days.
    """
    hourly = get_latest_records(
        get_valid_station_lines(files), ["station_id", "ts"], DELIVERY_ORDER
    )
    return rounded_slots(hourly.fillna(0.0, PRECIPITATION), days)


def weather_files_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_loss: float | None = None,
) -> DataFrame:
    """Merge the landed weather files into one raw hourly table for the study periods.

    ``data_dir`` may also be the landing directory itself. No filling, rounding or deduplication is applied.
    Publishes ``weather_raw``, sorted by station and time, along with ``weather_raw_nulls`` and ``weather_skipped_files``.
    If ``max_loss`` is set, the previous table is kept when any column would lose more than that fraction of its values.
    """
    out_dir = out_dir or generate_run_dir(spark)
    parsed_lines = parse_weather_lines(read_weather_files(spark, data_dir)).filter(
        "in_period OR status != 'loaded'"
    )
    with few_files_at_a_time(spark):
        lines = staged(
            parsed_lines.select(*FILE_COLUMNS, line_hash(), skipped_file_column())
        )
    report_skipped(
        lines.filter("skipped.status IS NOT NULL").select("skipped.*"),
        f"{out_dir}/weather_skipped_files",
    )
    # The last sort key avoids skew by letting a heavily duplicated line span several partitions.
    sorted_lines = lines.filter("ts IS NOT NULL").orderBy(
        "station_id", "ts", "line_hash"
    )
    return write_with_null_report(
        Table(spark, f"{out_dir}/weather_raw"),
        sorted_lines.select(*FILE_COLUMNS),
        max_loss,
    )


def landed_weather_half_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build half-hourly series directly from the landed weather files, without loading a readings table first.

    All gaps within a period are interpolated regardless of length; ``gap_hours`` is the length of the gap around a slot.
    """
    return build_landed_weather_slots(read_weather_files(spark, data_dir))


def weather_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the encoding, missing columns and usable row count of each landed weather file."""
    missing_names_sql = ", ".join(
        f"if({column}_position = 0, '{column}', NULL)" for column in FILE_COLUMNS
    )
    missing_columns = F.expr(
        f"if(status = 'loaded', concat_ws(',', {missing_names_sql}), NULL)"
    )
    return (
        parse_weather_lines(read_landed_files(spark, data_dir, "weather"))
        .groupBy(
            "file_path",
            "status",
            "encoding_name",
            missing_columns.alias("missing_columns"),
        )
        .agg(
            F.expr("if(status = 'loaded', count_if(is_data), NULL) AS data_rows"),
            F.expr("if(status = 'loaded', count_if(in_period), NULL) AS period_rows"),
        )
    )
