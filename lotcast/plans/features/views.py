"""Training feature tables for each horizon, for inspection and for use with other ML algorithms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from lotcast.functions.clock import extract_time_fields
from lotcast.functions.opening_hours import within_hours
from lotcast.models.inputs import (
    HORIZON_COLUMNS,
    holiday_flags,
    holiday_index,
    holiday_vocabulary,
    prepare_horizon_rows,
    get_input_names,
    filter_operating_hours,
)
from lotcast.operators.ordering import train_size, with_time_split
from lotcast.operators.series import with_running_totals
from lotcast.schemas import AIR_GRADES
from lotcast.session import run_concurrently, generate_run_dir, staged
from lotcast.sources.inputs import read_history, read_input
from lotcast.sources.table import Table


def _get_view_columns(columns: Sequence[str]) -> list[str]:
    insert_at = columns.index("is_holiday") + 1
    return [
        "site_id",
        "ts",
        *columns[:insert_at],
        "holiday_index",
        *columns[insert_at:],
        "parked",
    ]


def _write_view(
    df: DataFrame, horizon: str, vocabulary: Sequence[str], out_dir: str
) -> DataFrame:
    columns = HORIZON_COLUMNS[horizon]
    metadata = {
        "inputs": get_input_names(columns, vocabulary),
        "holidays": list(vocabulary),
    }
    return Table(df.sparkSession, f"{out_dir}/{horizon}_view").write(
        df.selectExpr(*_get_view_columns(columns)), metadata
    )


def slot_feature_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build features for the very short range (air quality values) and short range (air quality grades) models.

    Writes ``vshort_view`` and ``short_view``, each with its ordered feature list in the table metadata, and returns
    the columns of both. ``holiday_index`` identifies which one-hot holiday feature is set.
    """
    out_dir = out_dir or generate_run_dir(spark)
    vocabulary = holiday_vocabulary(read_input(spark, data_dir, "slot_history"))
    features_df = prepare_horizon_rows(
        read_history(spark, data_dir), "vshort"
    ).withColumn("holiday_index", holiday_index(vocabulary))
    combined_df = staged(
        features_df.selectExpr(
            *_get_view_columns([*HORIZON_COLUMNS["vshort"], *AIR_GRADES])
        )
    )
    run_concurrently(
        spark,
        lambda horizon: _write_view(combined_df, horizon, vocabulary, out_dir),
        ["vshort", "short"],
    )
    return combined_df


def mid_feature_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build features for the mid range model: operating slots only, with weather aggregated by day.

    Writes ``mid_view``, with its ordered feature list in the table metadata.
    """
    out_dir = out_dir or generate_run_dir(spark)
    vocabulary = holiday_vocabulary(
        filter_operating_hours(read_input(spark, data_dir, "slot_history"))
    )
    features_df = prepare_horizon_rows(read_history(spark, data_dir), "mid").withColumn(
        "holiday_index", holiday_index(vocabulary)
    )
    return _write_view(features_df, "mid", vocabulary, out_dir)


def holiday_one_hot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode holiday names using the training set's vocabulary, so unseen names encode as all zeros.

    Writes the vocabulary to ``holiday_vocabulary``.
    """
    out_dir = out_dir or generate_run_dir(spark)
    split_df = with_time_split(
        read_history(spark, data_dir, ["holiday_name"]), ["site_id"]
    )
    df = staged(split_df.select("site_id", "ts", "is_train", "holiday_name"))
    vocabulary = holiday_vocabulary(df.filter("is_train"))
    vocabulary_df = spark.tvf.posexplode(lit(vocabulary).cast("ARRAY<STRING>")).toDF(
        "holiday_index", "holiday_name"
    )
    Table(spark, f"{out_dir}/holiday_vocabulary").write(vocabulary_df)
    is_unseen = (
        expr("coalesce(holiday_name, '') != ''") & holiday_index(vocabulary).isNull()
    )
    return df.withColumns(
        {"holiday_flags": holiday_flags(vocabulary), "is_unseen": is_unseen}
    ).drop("holiday_name")


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a chronological 80/20 train/test split per site, separately for all slots and for operating slots."""
    slots = read_history(spark, data_dir, ["is_holiday"]).withColumns(
        extract_time_fields()
    )
    flagged_df = slots.select("site_id", "ts", within_hours().alias("is_operating"))
    numbered_df = with_running_totals(
        flagged_df, ["site_id"], {"slots": "1", "operating": "int(is_operating)"}
    )
    slot_split, mid_split = (
        when(col(f"{name}_so_far") <= train_size(f"{name}_in_all"), "train").otherwise(
            "test"
        )
        for name in ("slots", "operating")
    )
    return numbered_df.select(
        "site_id",
        "ts",
        col("slots_so_far").alias("row_no"),
        slot_split.alias("slot_split"),
        when(col("is_operating"), mid_split).alias("mid_split"),
    )
