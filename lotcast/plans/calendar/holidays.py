"""Build the holiday calendar from a holiday API's monthly JSON responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, posexplode, transform, trunc

from lotcast.functions.clock import parse_compact_date
from lotcast.functions.periods import generate_study_months
from lotcast.operators.columns import with_columns_evaluated_once
from lotcast.operators.joins import join_lookup
from lotcast.operators.latest import get_earliest_records
from lotcast.plans.reports import report_skipped
from lotcast.session import generate_run_dir
from lotcast.sources.inputs import read_input, read_optional_input
from lotcast.sources.table import Table

_RESPONSE_SCHEMA = "answer STRUCT<response: STRUCT<body: STRUCT<totalCount: VARIANT, items: STRING>>>, complete BOOLEAN, fault STRING"
_ENTRY_SCHEMA = "locdate STRING, dateName STRING, isHoliday STRING"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Add each fetch's ``total_count``, ``count_is_number``, ``entries`` and ``status`` (failed, malformed or ok).

    The response schema varies (an object for one entry, an array for several, an empty string for none), so entries
    are kept as JSON strings to be parsed individually. For duplicate keys, the last value is used.
    """
    # Spark ignores content after the first JSON value. Detect it by wrapping the text in both an object and an array,
    # since no trailing content is valid in both.
    wrapped = expr("""'{"answer":' || response_text || ',"complete":true}'""")
    is_valid = "parsed.fault IS NULL AND parsed.complete AND json_array_length('[' || response_text || ']') = 1"
    total, items = (
        f"parsed.answer.response.body.{field}" for field in ("totalCount", "items")
    )
    responses = with_columns_evaluated_once(
        payloads, {"parsed": from_json(wrapped, _RESPONSE_SCHEMA, _STRICT_JSON_OPTIONS)}
    )
    return responses.withColumn(
        "item", expr(f"from_json({items}, 'item STRING').item")
    ).selectExpr(
        *payloads.columns,
        f"try_cast({total} AS DOUBLE) AS total_count",
        f"schema_of_variant({total}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)' AS count_is_number",
        "if(startswith(item, '['), from_json(item, 'ARRAY<STRING>'), array(item)) AS entries",
        f"if(http_status = 200, if({is_valid} AND total_count IS NOT NULL, 'ok', 'malformed'), 'failed') AS status",
    )


def _extract_holiday_entries(payloads: DataFrame) -> DataFrame:
    entries = transform("entries", lambda entry: from_json(entry, _ENTRY_SCHEMA))
    return (
        parse_responses(payloads)
        .filter("status = 'ok' AND total_count != 0")
        .select(
            "fetch_id", "fetched_at", posexplode(entries).alias("position", "entry")
        )
        .withColumns(
            {
                "holiday_date": parse_compact_date("entry.locdate"),
                "holiday_name": col("entry.dateName"),
            }
        )
        .filter(
            "entry.isHoliday = 'Y' AND holiday_date IS NOT NULL AND holiday_name != ''"
        )
        .drop("entry")
    )


def holidays(payloads: DataFrame) -> DataFrame:
    """Return one row per ``holiday_date``, using the first valid entry of the earliest fetch that contains it."""
    earliest = get_earliest_records(
        _extract_holiday_entries(payloads), ["holiday_date"], ["fetch_id", "position"]
    )
    return earliest.selectExpr("holiday_date", "holiday_name", "1 AS is_holiday")


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read holidays from ``data_dir``. The result is empty if there are no holiday payloads."""
    return holidays(read_optional_input(spark, data_dir, "holiday_payloads"))


def read_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holiday's ``slot_date`` and ``announced_at``, the earliest fetch time of a response containing it."""
    entries = _extract_holiday_entries(
        read_optional_input(spark, data_dir, "holiday_payloads")
    )
    return entries.groupBy(col("holiday_date").alias("slot_date")).agg(
        F.min("fetched_at").alias("announced_at")
    )


def with_holidays(df: DataFrame, holiday_dates: DataFrame) -> DataFrame:
    """Join ``holiday_name`` and ``is_holiday`` on ``slot_date``, defaulting to '' and 0 for non-holidays."""
    holiday_lookup = holiday_dates.selectExpr(
        "holiday_date AS slot_date", "holiday_name", "is_holiday"
    )
    return join_lookup(df, holiday_lookup, ["slot_date"]).fillna(
        {"holiday_name": "", "is_holiday": 0}
    )


def holiday_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the public holiday table from the raw API responses.

    Writes ``holidays`` in date order, and reports failed and malformed fetches in ``holiday_skipped_fetches``.
    """
    out_dir = out_dir or generate_run_dir(spark)
    payloads = read_input(spark, data_dir, "holiday_payloads")
    skipped = (
        parse_responses(payloads)
        .filter("status != 'ok'")
        .select("fetch_id", "asked_month", "http_status", "status")
    )
    report_skipped(skipped, f"{out_dir}/holiday_skipped_fetches")
    return Table(spark, f"{out_dir}/holidays").write(
        holidays(payloads).orderBy("holiday_date")
    )


def holiday_fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each month in the study periods has a valid holiday response.

    Months with status ``not_fetched`` or ``failed`` must be fetched again; ``empty`` and ``ok`` months are complete.
    """
    fetches = (
        parse_responses(read_input(spark, data_dir, "holiday_payloads"))
        .withColumn("is_good", expr("status = 'ok' AND count_is_number"))
        .groupBy(trunc("asked_month", "month").alias("month_start"))
        .agg(
            expr("count(*) AS fetch_count"),
            expr("count_if(is_good) AS good_count"),
            expr(
                "try_cast(min_by(total_count, fetch_id) FILTER (WHERE is_good) AS INT) AS entry_count"
            ),
        )
    )
    status = """CASE WHEN fetch_count = 0 THEN 'not_fetched'
                     WHEN good_count = 0 THEN 'failed'
                     WHEN entry_count = 0 THEN 'empty'
                     ELSE 'ok' END"""
    return (
        spark.tvf.explode(generate_study_months())
        .toDF("month_start")
        .join(fetches, "month_start", "left")
        .fillna(0, ["fetch_count", "good_count"])
        .withColumn("status", expr(status))
    )
