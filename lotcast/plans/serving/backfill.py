"""Backfill historical occupancy estimates for sites without a gate counter."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, to_date

from lotcast.plans.features.feature_table import feature_table_build
from lotcast.plans.training.horizons import Models, load_or_train_models
from lotcast.session import generate_run_dir, repartition_across_cluster
from lotcast.sources.table import Table


def backfill(features: DataFrame, models: Models) -> DataFrame:
    """Score each model's rows of a feature table. ``rule_estimate`` is returned for comparison and is not a feature.

    The pipelines are applied to the table as is, without refitting. ``has_null_input`` flags rows where a model used
    an imputed value, and ``is_unseen_holiday`` flags rows whose holiday name was not seen in training.
    """

    def score_horizon(horizon: str) -> DataFrame:
        model = models[horizon]
        layout = models[horizon].layout
        has_null = expr(
            " OR ".join(f"_row.{column} IS NULL" for column in layout.columns)
        )
        is_unseen = ~coalesce("holiday_name", lit("")).isin("", *layout.holidays)
        return model.transform(features.drop("predicted")).select(
            lit(horizon).alias("forecast_type"),
            "site_id",
            "ts",
            col("parked").alias("rule_estimate"),
            has_null.alias("has_null_input"),
            is_unseen.alias("is_unseen_holiday"),
            "predicted",
        )

    return reduce(DataFrame.union, map(score_horizon, models))


def saved_model_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate historical occupancy for sites without a gate counter, using models trained on sites that have one.

    Builds ``features`` with ``feature_table_build``, and writes all three models' predictions to ``backfill``.
    """
    out_dir = out_dir or generate_run_dir(spark)
    models = load_or_train_models(spark, data_dir, model_dir)
    features = repartition_across_cluster(
        feature_table_build(spark, data_dir, out_dir), "site_id", to_date("ts")
    )
    return Table(spark, f"{out_dir}/backfill").write(backfill(features, models))
