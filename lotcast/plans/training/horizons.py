"""Train and evaluate the very short, short and mid range production models, each covering all sites.

A *model directory* holds one published model per horizon. Jobs use ``model_dir`` when it is provided. Otherwise
they share a default directory scoped to the current Spark application and ``slot_history`` input.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotcast.errors import NoTrainingRowsError
from lotcast.functions.clock import extract_time_fields
from lotcast.functions.opening_hours import within_hours
from lotcast.models.horizon_model import (
    FIT_HEAP_BYTES,
    HorizonModel,
    sort_for_cache_locality,
)
from lotcast.models.inputs import HORIZON_COLUMNS, prepare_horizon_rows
from lotcast.models.settings import DEFAULT_FOREST_SETTINGS, ForestSettings
from lotcast.operators.accuracy import accuracy_report, error_summary, input_count
from lotcast.operators.joins import join_lookup
from lotcast.operators.latest import deduplicate
from lotcast.operators.ordering import first_test_times
from lotcast.schemas import HORIZONS
from lotcast.session import (
    get_application_dir,
    run_concurrently,
    meanwhile,
    repartition_across_cluster,
    staged,
    temporary_staging,
)
from lotcast.sources.inputs import fingerprint_inputs, read_input
from lotcast.sources.publishing import OutputDirectory
from lotcast.sources.table import Table

Models = Mapping[str, HorizonModel]


def get_chosen_depths_table(spark: SparkSession, model_dir: str) -> Table:
    """Return the table in ``model_dir`` that stores the tuned ``max_depth`` for each ``forecast_type``."""
    return Table(spark, f"{model_dir}/chosen_depths")


def load_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the labelled slots for reuse across training passes."""
    return deduplicate(read_input(spark, data_dir, "slot_history"), ["site_id", "ts"])


def train_models(
    slots: DataFrame,
    model_dir: str,
    horizons: Sequence[str] = HORIZONS,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> Models:
    """Train the horizon models concurrently on labelled ``slots`` and publish them to ``model_dir``.

    If the directory has a ``chosen_depths`` table, its values override ``settings.max_depth``.
    """
    spark = slots.sparkSession
    depths_table = get_chosen_depths_table(spark, model_dir)
    depths = dict(depths_table.read().collect()) if depths_table.exists() else {}

    def train_group(group: list[str]) -> list[HorizonModel]:
        group_settings = replace(
            settings, max_depth=depths.get(group[0], settings.max_depth)
        )
        with temporary_staging(spark):
            rows = prepare_horizon_rows(slots, group[0])
            if group == ["mid"]:
                # Stage the rows because fitting reads them several times and the daily weather requires a shuffle.
                train_df = rows.select(
                    "site_id", "ts", *HORIZON_COLUMNS["mid"], "holiday_name", "parked"
                )
                models = [HorizonModel.fit(staged(train_df), "mid", group_settings)]
            else:
                models = HorizonModel.fit_together(rows, group, group_settings)
        paths = (f"{model_dir}/{horizon}" for horizon in group)
        run_concurrently(
            spark,
            lambda pair: pair[0].save(spark, pair[1]),
            zip(models, paths, strict=True),
            FIT_HEAP_BYTES,
        )
        return models

    # The two shorter horizons use the same rows, so they share training passes when their depths match.
    groups = defaultdict(list)
    for horizon in horizons:
        groups[horizon == "mid", depths.get(horizon, settings.max_depth)].append(
            horizon
        )
    grouped_models = run_concurrently(
        spark, train_group, groups.values(), FIT_HEAP_BYTES
    )
    models_by_horizon = dict(
        zip(chain(*groups.values()), chain(*grouped_models), strict=True)
    )
    return {horizon: models_by_horizon[horizon] for horizon in horizons}


def fit_horizon_models(
    rows: Mapping[str, DataFrame], settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> Models:
    """Fit each horizon's model on its own rows, concurrently and without saving. Skip horizons with no rows."""

    def fit_or_none(horizon: str) -> HorizonModel | None:
        try:
            return HorizonModel.fit(rows[horizon], horizon, settings)
        except NoTrainingRowsError:
            return None

    models = run_concurrently(
        rows[HORIZONS[0]].sparkSession, fit_or_none, rows, FIT_HEAP_BYTES
    )
    return {
        horizon: model for horizon, model in zip(rows, models, strict=True) if model
    }


def load_models(
    spark: SparkSession, model_dir: str, horizons: Sequence[str] = HORIZONS
) -> Models:
    """Load the latest published model for each horizon from ``model_dir``."""
    paths = (f"{model_dir}/{horizon}" for horizon in horizons)
    models = run_concurrently(
        spark, partial(HorizonModel.load, spark), paths, FIT_HEAP_BYTES
    )
    return dict(zip(horizons, models, strict=True))


def find_untrained_horizons(
    spark: SparkSession, model_dir: str, horizons: Sequence[str] = HORIZONS
) -> list[str]:
    """Return the horizons that have no published model in ``model_dir``."""
    return [
        horizon
        for horizon in horizons
        if not OutputDirectory(spark, f"{model_dir}/{horizon}").exists()
    ]


def get_default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Return this application's model directory, which changes whenever ``slot_history`` in ``data_dir`` does."""
    return f"{get_application_dir(spark)}/models-{fingerprint_inputs(spark, data_dir, 'slot_history')}"


def load_or_train_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    horizons: Sequence[str] = HORIZONS,
) -> Models:
    """Load the models for scoring. Missing models are trained first only when using the default directory."""
    if model_dir is None:
        model_dir = get_default_model_dir(spark, data_dir)
        if untrained_horizons := find_untrained_horizons(spark, model_dir, horizons):
            train_models(
                load_training_history(spark, data_dir), model_dir, untrained_horizons
            )
    return load_models(spark, model_dir, horizons)


class _PendingModels(Mapping):
    def __init__(self, future: Future[Models]):
        self._pending = future

    def __getitem__(self, horizon: str) -> HorizonModel:
        return self._pending.result()[horizon]

    def __iter__(self) -> Iterator[str]:
        return iter(self._pending.result())

    def __len__(self) -> int:
        return len(self._pending.result())


@contextmanager
def coming_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Iterator[Models]:
    """Run :func:`load_or_train_models` in the background while the ``with`` block executes.

    The first access blocks until the models are ready. Models missing from an explicit ``model_dir`` raise on entry.
    """
    if model_dir is not None and find_untrained_horizons(spark, model_dir):
        load_models(spark, model_dir)
    with meanwhile(
        spark, lambda: load_or_train_models(spark, data_dir, model_dir)
    ) as future:
        yield _PendingModels(future)


def score_horizons(
    all_slots: DataFrame, operating: DataFrame, models: Models
) -> DataFrame:
    """Score each horizon's rows and return ``forecast_type``, ``site_id``, ``ts``, ``parked`` and ``predicted``.

    The mid range model scores ``operating``, and the other two share a single pass over ``all_slots``.
    """
    all_slots = sort_for_cache_locality(all_slots)
    operating = sort_for_cache_locality(operating)
    wide_predictions = models["short"].predict(
        models["vshort"].predict(all_slots, "vshort"), "short"
    )
    near_predictions = wide_predictions.selectExpr(
        "*", "stack(2, 'vshort', vshort, 'short', short) AS (forecast_type, predicted)"
    )
    mid_predictions = (
        models["mid"].predict(operating).withColumn("forecast_type", lit("mid"))
    )
    columns = ("forecast_type", "site_id", "ts", "parked", "predicted")
    return near_predictions.select(*columns).union(mid_predictions.select(*columns))


def compute_site_test_starts(slots: DataFrame) -> DataFrame:
    """Find the start of each site's last 20%: ``all_from`` for all slots, ``operating_from`` for operating slots."""
    times = (
        slots.select("site_id", "ts", "is_holiday")
        .distinct()
        .withColumns(extract_time_fields())
    )
    times = times.select("site_id", "ts", within_hours().alias("is_operating"))
    return first_test_times(
        times, ["site_id"], {"all_from": "true", "operating_from": "is_operating"}
    )


def _count_inputs(models: Models) -> dict[str, int]:
    return {horizon: len(model.layout.names) for horizon, model in models.items()}


def evaluate_models(slots: DataFrame, models: Models) -> DataFrame:
    """Return ``test_rows``, ``input_count`` and ten accuracy metrics per horizon on the last 20% of each site's rows.

    Duplicate slots count once. Computing the split needs just three columns, so only the test days shuffle full rows.
    """
    slots_with_cutoffs = join_lookup(
        slots, compute_site_test_starts(slots), ["site_id"], "inner"
    )
    test_day_slots = repartition_across_cluster(
        slots_with_cutoffs.filter("ts >= to_date(least(all_from, operating_from))"),
        "site_id",
        "ts",
    ).distinct()
    all_slots = prepare_horizon_rows(test_day_slots, "vshort").filter("ts >= all_from")
    operating = prepare_horizon_rows(test_day_slots, "mid").filter(
        "ts >= operating_from"
    )
    predictions = staged(
        score_horizons(all_slots, operating, models).drop("site_id", "ts")
    )
    return accuracy_report(
        predictions, ["forecast_type"], _count_inputs(models)
    ).withColumnRenamed("pair_count", "test_rows")


def horizon_models_train(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Train the three models on all labelled slots, publish them, and report their training metrics."""
    slots = load_training_history(spark, data_dir)
    models = train_models(
        slots, model_dir or get_default_model_dir(spark, data_dir), settings=settings
    )
    predictions = score_horizons(
        prepare_horizon_rows(slots, "vshort"),
        prepare_horizon_rows(slots, "mid"),
        models,
    )
    return error_summary(predictions, ["forecast_type"]).select(
        "forecast_type",
        col("pair_count").alias("train_rows"),
        input_count(_count_inputs(models)).alias("input_count"),
        col("r2").alias("train_r2"),
    )


def horizon_models_evaluate(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Reload the three saved models and report ten accuracy metrics on the last 20% of each site's rows.

    These rows were used in training, so this validates the saved models but does not measure generalization. For
    out-of-sample accuracy, see ``holdout_forecast``.
    """
    return evaluate_models(
        read_input(spark, data_dir, "slot_history"),
        load_or_train_models(spark, data_dir, model_dir),
    )
