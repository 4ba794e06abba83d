"""Time-based holdout evaluation: train on each site's earlier rows and predict the later ones to avoid leakage."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lotcast.errors import LotcastError
from lotcast.models.horizon_model import (
    FIT_HEAP_BYTES,
    HorizonModel,
    sort_for_cache_locality,
)
from lotcast.models.inputs import prepare_horizon_rows
from lotcast.models.settings import (
    SITE_FOREST_SETTINGS,
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
)
from lotcast.models.site_models import fit_site_models, predict_per_site
from lotcast.operators.accuracy import accuracy_report
from lotcast.operators.joins import join_lookup
from lotcast.operators.ordering import with_time_split
from lotcast.plans.training.horizons import score_horizons, compute_site_test_starts
from lotcast.session import (
    run_concurrently,
    generate_run_dir,
    repartition_across_cluster,
    staged,
)
from lotcast.sources.inputs import read_history, read_input
from lotcast.sources.table import Table


def _split_rows(slots: DataFrame, horizon: str) -> DataFrame:
    return staged(with_time_split(prepare_horizon_rows(slots, horizon), ["site_id"]))


def build_holdout_splits(history: DataFrame) -> dict[str, DataFrame]:
    """Return the deduplicated rows for each horizon, with ``is_train`` set on the earliest 80 percent per site.

    The cutoffs are computed from just three columns to avoid sorting and numbering the full rows.
    """
    with_cutoffs_df = staged(
        join_lookup(
            history, staged(compute_site_test_starts(history)), ["site_id"], "inner"
        ).distinct()
    )
    all_slots = prepare_horizon_rows(with_cutoffs_df, "vshort").withColumn(
        "is_train", expr("ts < all_from")
    )
    operating_slots = staged(
        prepare_horizon_rows(with_cutoffs_df, "mid").withColumn(
            "is_train", expr("ts < operating_from")
        )
    )
    return {"vshort": all_slots, "short": all_slots, "mid": operating_slots}


def holdout_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Train the three horizon models on the first 80 percent of each site's rows, and predict the rest."""
    splits = build_holdout_splits(read_input(spark, data_dir, "slot_history"))

    def fit_models(horizons: list[str]) -> list[HorizonModel]:
        return HorizonModel.fit_together(
            splits[horizons[0]].filter("is_train"), horizons, settings
        )

    (vshort, short), (mid,) = run_concurrently(
        spark, fit_models, [["vshort", "short"], ["mid"]], FIT_HEAP_BYTES
    )
    test_dfs = (splits[horizon].filter("NOT is_train") for horizon in ("vshort", "mid"))
    return score_horizons(*test_dfs, {"vshort": vshort, "short": short, "mid": mid})


def half_hour_holdout(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Measure how much the slot minute feature improves the very short range model on the holdout set.

    Trains with and without ``by_half_hour`` on the same split as ``holdout_forecast``, and returns ten metrics for each.
    If the improvement is clear, train with that setting; all scoring jobs support such models without changes.
    """
    split_df = _split_rows(read_history(spark, data_dir), "vshort")
    train_df = split_df.filter("is_train")
    test_df = sort_for_cache_locality(
        repartition_across_cluster(split_df.filter("NOT is_train"), "site_id", "ts")
    )

    def train_and_evaluate(by_half_hour: bool) -> DataFrame:
        model = HorizonModel.fit(
            train_df, "vshort", replace(settings, by_half_hour=by_half_hour)
        )
        evaluation_df = staged(
            model.predict(test_df).selectExpr(
                "'vshort' AS forecast_type", "parked", "predicted"
            )
        )
        report = accuracy_report(
            evaluation_df, ["forecast_type"], {"vshort": len(model.layout.names)}
        )
        return report.select(lit(by_half_hour).alias("by_half_hour"), "*")

    hourly_report, half_hourly_report = run_concurrently(
        spark, train_and_evaluate, [False, True], FIT_HEAP_BYTES
    )
    return hourly_report.union(half_hourly_report).withColumnRenamed(
        "pair_count", "test_rows"
    )


def site_models_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = SITE_FOREST_SETTINGS,
) -> DataFrame:
    """Train one very short range model per site on the first 80 percent of its rows, and predict the rest.

    Writes every site's trees and ordered feature list to ``site_models``.
    """
    if settings.by_half_hour:
        raise LotcastError(
            "The sites' own models have fixed inputs, so by_half_hour doesn't apply to them."
        )
    out_dir = out_dir or generate_run_dir(spark)
    split_df = _split_rows(read_history(spark, data_dir), "vshort")
    models = Table(spark, f"{out_dir}/site_models").write(
        fit_site_models(split_df.filter("is_train"), settings)
    )
    return predict_per_site(
        split_df.filter("NOT is_train"), models, keep=["ts", "train_rows", "parked"]
    )
