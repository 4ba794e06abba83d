"""Ingestion of air-quality exports, whose headers vary between files in language, spelling and order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from lotcast.errors import MissingInputError
from lotcast.functions.clock import parse_hour_code
from lotcast.functions.csv_text import field_at_sql, parse_number
from lotcast.operators.interpolation import from_tenths, to_tenths
from lotcast.operators.joins import find_substring_matches, join_lookup
from lotcast.plans.air.series import clear_error_codes, graded_slots
from lotcast.plans.reports import report_skipped, write_with_null_report
from lotcast.schemas import AIR_MEASURES
from lotcast.session import generate_run_dir, staged
from lotcast.sources.inputs import read_input
from lotcast.sources.landing import (
    explode_data_lines,
    file_texts,
    line_hash,
    read_landed_files,
    skipped_file_column,
    split_header,
)
from lotcast.sources.table import Table

# A header maps to the first role (canonical column) with an alias it contains, ignoring spaces and case.
HEADER_ALIASES = {
    "time": ("측정일시", "DATE"),
    "station": ("측정소명", "STATION"),
    "pm10": ("PM10",),
    "pm25": ("PM2.5", "PM25"),
}

_IS_CSV = "endswith(file_path, '.csv')"
_IS_LOCK_FILE = "startswith(substring_index(file_path, '/', -1), '~$')"
_IS_EXPORT = f"{_IS_CSV} AND NOT {_IS_LOCK_FILE}"


def read_air_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the air exports from a data or landing directory, raising ``MissingInputError`` if there are none."""
    files = read_landed_files(spark, source_dir, "air").filter(_IS_EXPORT)
    if files.isEmpty():
        raise MissingInputError(f"No CSV file has landed below air/ in {source_dir}.")
    return files


def _header_role_sql(header: str) -> str:
    patterns = {
        role: "|".join(rf"\Q{alias}\E" for alias in aliases)
        for role, aliases in HEADER_ALIASES.items()
    }
    when_clauses = (
        f"WHEN replace({header}, ' ', '') RLIKE r'(?iu){patterns[role]}' THEN '{role}'"
        for role in HEADER_ALIASES
    )
    return f"CASE {' '.join(when_clauses)} END"


def parse_air_files(files: DataFrame) -> DataFrame:
    """Parse each landed file into ``status``, ``header``, header ``roles``, ``<role>_position`` columns and ``body``.

    The status is ``ignored`` (not CSV), ``lock`` (a spreadsheet lock file), ``unreadable`` (empty or not UTF-8),
    ``wrong_layout`` (missing time or station column) or ``loaded``. A role's position is that of its leftmost
    column, or 0 if absent. Only loaded files have a body.
    """
    status_expr = f"""CASE WHEN NOT {_IS_CSV} THEN 'ignored'
                      WHEN {_IS_LOCK_FILE} THEN 'lock'
                      WHEN header IS NULL THEN 'unreadable'
                      WHEN time_position = 0 OR station_position = 0 THEN 'wrong_layout'
                      ELSE 'loaded' END"""
    return (
        split_header(file_texts(files, _IS_EXPORT, ["utf-8"]))
        .withColumn(
            "roles", expr(f"transform(header, name -> {_header_role_sql('name')})")
        )
        .withColumns(
            {
                f"{role}_position": expr(f"array_position(roles, '{role}')")
                for role in HEADER_ALIASES
            }
        )
        .withColumn("status", expr(status_expr))
        .withColumn("body", expr("if(status = 'loaded', body, NULL)"))
    )


def parse_air_lines(files: DataFrame) -> DataFrame:
    """Parse landed air files into one row per line. Every file yields at least one row; ``is_data`` flags data rows."""
    position_cols = (f"{role}_position" for role in HEADER_ALIASES)
    parsed_files = parse_air_files(files).select(
        "file_path", "landed_at", "first_byte", "status", "body", *position_cols
    )
    field_exprs = {
        role: field_at_sql("fields", f"{role}_position") for role in HEADER_ALIASES
    }
    return explode_data_lines(parsed_files).select(
        "file_path",
        "landed_at",
        "status",
        *(
            expr(
                f"if(status = 'loaded', {measure}_position > 0, NULL) AS has_{measure}"
            )
            for measure in AIR_MEASURES
        ),
        "line_no",
        expr("fields IS NOT NULL AS is_data"),
        expr(field_exprs["station"]).alias("station_name"),
        parse_hour_code(field_exprs["time"]).alias("ts"),
        *(
            parse_number(field_exprs[measure]).alias(measure)
            for measure in AIR_MEASURES
        ),
    )


def match_readings_to_districts(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each line with a non-null timestamp to every site district that its station name contains."""
    readings = lines.filter("ts IS NOT NULL")
    return join_lookup(
        readings,
        find_substring_matches(readings, "station_name", sites, "district"),
        ["station_name"],
        "inner",
    )


def build_district_air_slots(
    files: DataFrame, sites: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Build each district's graded half-hourly series from its stations' hourly mean, rounded to one decimal.

    Lines are deduplicated and error codes are excluded from the mean. If ``days`` is given, as rows of ``district``
    and ``slot_date``, only the weeks containing those days are generated.
    """
    readings = match_readings_to_districts(
        staged(parse_air_lines(files).select("station_name", "ts", *AIR_MEASURES)),
        sites,
    )
    hourly = (
        clear_error_codes(readings.distinct())
        .withColumns({measure: to_tenths(measure) for measure in AIR_MEASURES})
        .groupBy("district", "ts")
        .agg(
            *(from_tenths(f"avg({measure})").alias(measure) for measure in AIR_MEASURES)
        )
    )
    return graded_slots(hourly, ["district"], days)


def air_files_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    max_loss: float | None = None,
) -> DataFrame:
    """Merge the landed air files into one raw hourly table for the sites' districts.

    Reads the files under ``air/`` in ``landing_dir``, which defaults to ``data_dir``. No cleaning is applied: error
    codes and duplicates are kept. Publishes ``air_raw``, sorted by district and time, along with ``air_raw_nulls`` and
    ``air_skipped_files``. Each file is read and parsed once. If ``max_loss`` is set, the existing table is kept when a
    column would lose more than that fraction of its values, for example because a header is no longer recognised.
    """
    out_dir = out_dir or generate_run_dir(spark)
    sites = read_input(spark, data_dir, "sites")
    parsed = parse_air_lines(read_air_files(spark, landing_dir or data_dir))
    lines = staged(
        parsed.select(
            "station_name", "ts", *AIR_MEASURES, line_hash(), skipped_file_column()
        )
    )
    report_skipped(
        lines.filter("skipped.status IS NOT NULL").select("skipped.*"),
        f"{out_dir}/air_skipped_files",
    )
    # line_hash salts the sort so that a heavily duplicated line can be spread across several tasks.
    sorted_readings = match_readings_to_districts(lines, sites).orderBy(
        "district", "ts", "line_hash"
    )
    raw = sorted_readings.select("district", "station_name", "ts", *AIR_MEASURES)
    return write_with_null_report(Table(spark, f"{out_dir}/air_raw"), raw, max_loss)


def district_air_half_hourly(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Build a graded half-hourly series for each site district directly from the landed air files.

    All gaps within a period are filled, regardless of length; ``gap_hours`` is the length of the gap around each slot.
    """
    files = read_air_files(spark, landing_dir or data_dir)
    return build_district_air_slots(files, read_input(spark, data_dir, "sites"))


def air_file_audit(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Report each landed air file's load status and how many of its rows are in the sites' districts."""
    file_cols = ["file_path", "status", "has_pm10", "has_pm25"]
    lines = parse_air_lines(read_landed_files(spark, landing_dir or data_dir, "air"))
    station_counts = staged(
        lines.groupBy(*file_cols, "station_name").agg(
            count_if("is_data").alias("line_count")
        )
    )
    matches = find_substring_matches(
        station_counts, "station_name", read_input(spark, data_dir, "sites"), "district"
    )
    matched_stations = matches.selectExpr(
        "station_name", "true AS in_district"
    ).distinct()
    return (
        join_lookup(station_counts, matched_stations, ["station_name"])
        .groupBy(*file_cols)
        .agg(
            expr("if(status = 'loaded', sum(line_count), NULL) AS data_rows"),
            expr(
                "if(status = 'loaded', sum(if(in_district, line_count, 0)), NULL) AS district_rows"
            ),
        )
    )


def air_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every header spelling in the landed air files, with the role it maps to.

    ``file_count`` is the number of files containing the header, and ``used_count`` the number in which that column
    is read. An unmapped spelling reveals schema drift before its values go missing downstream.
    """
    is_leftmost = "coalesce(array_position(roles, roles[i]) = i + 1, false)"
    header_struct = (
        f"struct(name AS header_text, roles[i] AS mapped_to, {is_leftmost} AS used)"
    )
    headers = f"transform(header, (name, i) -> {header_struct})"
    # Deduplicate headers within each file, keeping the first occurrence.
    distinct_headers = f"filter({headers}, (entry, i) -> array_position(header, entry.header_text) = i + 1)"
    return (
        parse_air_files(read_landed_files(spark, data_dir, "air"))
        .filter("first_byte = 0")
        .selectExpr(f"inline({distinct_headers})")
        .filter("header_text != ''")
        .groupBy("header_text", "mapped_to")
        .agg(count("*").alias("file_count"), count_if("used").alias("used_count"))
    )
