"""Data quality checks on the labelled slots before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_date

from lotcast.operators.ordering import series_ends
from lotcast.schemas import AIR_GRADES
from lotcast.sources.inputs import read_history, read_input

NULLABLE_INPUTS = ("temp_c", *AIR_GRADES)
PREVIEW_ROWS = 10


def history_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each site's labelled rows: total and deduplicated row counts, and null counts for model features."""
    null_count_cols = [f"null_{column}" for column in NULLABLE_INPUTS]
    daily_stats = (
        read_input(spark, data_dir, "slot_history")
        .groupBy("site_id", "ts", *NULLABLE_INPUTS)
        .agg(count("*").alias("deliveries"))
        .groupBy("site_id", to_date("ts"))
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("slots"),
            *(
                expr(f"count_if({column} IS NULL) AS null_{column}")
                for column in NULLABLE_INPUTS
            ),
        )
    )
    site_stats = daily_stats.groupBy("site_id").agg(
        F.sum("deliveries").alias("delivered_rows"),
        F.sum("slots").alias("slot_count"),
        count("*").alias("day_count"),
        *(F.sum(count_col).alias(count_col) for count_col in null_count_cols),
        expr("count_if(null_temp_c = slots) AS days_without_temp"),
    )
    return site_stats.withColumn(
        "is_complete", expr(f"{' + '.join(null_count_cols)} = 0")
    )


def history_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first and last ten slots of each site's time series."""
    preview_cols = ["bk_total", "temp_c", "parked"]
    head_tail_df = series_ends(
        read_history(spark, data_dir, preview_cols), ["site_id"], PREVIEW_ROWS
    )
    return head_tail_df.select("site_id", "series_end", "rank_no", "ts", *preview_cols)
