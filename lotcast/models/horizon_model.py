"""A random forest for one horizon across all sites, as a Spark ML pipeline that includes its feature preparation.

A saved model is a ``PipelineModel`` of built-in stages, so it needs neither this library nor its training data::

    PipelineModel.load("out/models/mid").transform(spark.read.parquet("out/features"))

The stages derive the horizon's rows from the slots, impute nulls, index the holiday name, encode it as a sparse
one-hot vector, assemble the feature vector, and apply the forest.
"""

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import lru_cache

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    var_pop,
    when,
)

from lotcast.errors import LotcastError, NoTrainingRowsError
from lotcast.models.flat_forest import FlatForest
from lotcast.models.forest import Forest, grow_forest
from lotcast.models.inputs import (
    holiday_index,
    build_horizon_sql,
    get_input_columns,
    get_input_names,
    stand_in,
    collect_vocabulary_and_aggregates,
)
from lotcast.models.settings import DEFAULT_FOREST_SETTINGS, ForestSettings
from lotcast.session import cached, run_concurrently
from lotcast.sources.publishing import OutputDirectory

# Spark ML trains the forest up to this row count. Above it, ``grow_forest`` does, with its own random sampling.
MAX_ROWS_FOR_SPARK_ML = 50_000

# Every training task sends a histogram per tree node, however few rows it has, so small tasks are wasteful. Task count
# and task size grow at the same rate.
MIN_ROWS_PER_TASK = 12_000

# Memory budgets for a task's histograms in one pass, and for the heap used by one fit on a single machine.
HISTOGRAM_MB = 64
FIT_HEAP_BYTES = 700 << 20


@dataclass(frozen=True)
class InputLayout:
    """A model's feature layout: ordered ``columns``, their null fill values, then one flag per holiday."""

    columns: list[str]
    stand_ins: list[float]
    holidays: list[str]

    @property
    def names(self) -> list[str]:
        """The feature names, in order."""
        return get_input_names(self.columns, self.holidays)

    @property
    def filled(self) -> list[str]:
        """SQL expressions that impute nulls in each column of the ``_row`` struct, aliased as ``_<column>``."""
        fill_values = zip(self.columns, self.stand_ins, strict=True)
        return [
            f"coalesce(double(_row.{column}), {value}D) AS _{column}"
            for column, value in fill_values
        ]

    def of(self, columns: Sequence[str]) -> "InputLayout":
        """Return the layout restricted to the given columns."""
        fill_values = dict(zip(self.columns, self.stand_ins, strict=True))
        return InputLayout(
            list(columns), [fill_values[column] for column in columns], self.holidays
        )

    def stages(self, spark: SparkSession) -> list[Transformer]:
        """Build the stages that turn the ``_row`` struct into the ``_inputs`` feature vector.

        Nulls are imputed in SQL, since Spark's Imputer truncates the mean of integers and rejects an all-null column.
        """
        impute_sql = ", ".join(self.filled)
        imputer = SQLTransformer(
            statement=f"SELECT *, {impute_sql}, _row.holiday_name AS _holiday FROM __THIS__"
        )
        numeric_columns = [f"_{column}" for column in self.columns]
        if not self.holidays:
            return [
                imputer,
                VectorAssembler(inputCols=numeric_columns, outputCol="_inputs"),
            ]
        # Null, empty and unknown names get the index after the last label, which is encoded as all zeros.
        indexer = StringIndexerModel.from_labels(
            self.holidays, "_holiday", "_holiday_no", handleInvalid="keep"
        )
        indexed_df = indexer.transform(spark.sql("SELECT '' AS _holiday"))
        encoder = OneHotEncoder(inputCol="_holiday_no", outputCol="_holidays").fit(
            indexed_df
        )
        return [
            imputer,
            indexer,
            encoder,
            VectorAssembler(
                inputCols=[*numeric_columns, "_holidays"], outputCol="_inputs"
            ),
        ]

    def with_inputs(self, rows: DataFrame, stages: Sequence[Transformer]) -> DataFrame:
        """Add ``_inputs`` to rows already prepared for the horizon. Missing columns are 0; extra ones are ignored."""
        defaults = dict.fromkeys(self.columns, "0") | {"holiday_name": "''"}
        fields = ", ".join(
            name if name in rows.columns else f"{value} AS {name}"
            for name, value in defaults.items()
        )
        prepared_df = PipelineModel(list(stages)).transform(
            rows.withColumn("_row", expr(f"struct({fields})"))
        )
        return prepared_df.drop(*set(prepared_df.columns) - {*rows.columns, "_inputs"})


@dataclass(frozen=True)
class HorizonModel:
    """A fitted pipeline and its feature layout. Large forests from long histories have a ``flat`` copy for scoring."""

    pipeline: PipelineModel
    layout: InputLayout
    flat: FlatForest | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        horizon: str,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    ) -> "HorizonModel":
        """Fit a model of ``parked`` on all ``rows``, the output of :func:`~lotcast.models.inputs.prepare_horizon_rows`.

        Everything, including the holiday vocabulary and the null fill values, is learned from these rows alone,
        and doesn't depend on the cluster.
        """
        return cls.fit_each(rows, horizon, [settings])[0]

    @classmethod
    def fit_each(
        cls, rows: DataFrame, horizon: str, settings_grid: Sequence[ForestSettings]
    ) -> list["HorizonModel"]:
        """Like :meth:`fit`, for several settings that use the same features. The rows are prepared only once."""
        return cls._fit(rows, [horizon], settings_grid)[0]

    @classmethod
    def fit_together(
        cls,
        rows: DataFrame,
        horizons: Sequence[str],
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    ) -> list["HorizonModel"]:
        """Like :meth:`fit`, for several horizons with the same rows. On a long history they share every data pass."""
        return [model for (model,) in cls._fit(rows, horizons, [settings])]

    @classmethod
    def _fit(
        cls,
        rows: DataFrame,
        horizons: Sequence[str],
        settings_grid: Sequence[ForestSettings],
    ) -> list[list["HorizonModel"]]:
        """For each horizon, fit one model per entry of ``settings_grid``."""
        spark, (by_half_hour,) = rows.sparkSession, {
            settings.by_half_hour for settings in settings_grid
        }
        inputs = [get_input_columns(horizon, by_half_hour) for horizon in horizons]
        columns = list(dict.fromkeys(name for names in inputs for name in names))
        aggregates = (
            count("*"),
            count("parked"),
            var_pop("parked"),
            *map(stand_in, columns),
        )
        holidays, summary = collect_vocabulary_and_aggregates(rows, aggregates)
        if not summary:
            raise NoTrainingRowsError(
                f"There are no rows to train the {horizons[0]} model on."
            )
        row_count, label_count, variance, *fill_values = summary
        if unlabelled_count := row_count - label_count:
            raise LotcastError(
                f"{unlabelled_count} of the rows to train the {horizons[0]} model on have no label."
            )
        full_layout = InputLayout(columns, fill_values, holidays)
        forest_groups = _fit_forests(
            rows, full_layout, inputs, row_count, variance, settings_grid
        )

        def build_models(index: int) -> list[HorizonModel]:
            layout = full_layout.of(inputs[index])
            horizon_stage = SQLTransformer(
                statement=build_horizon_sql(horizons[index], layout.columns)
            )
            stages = layout.stages(spark)
            regressors = [
                _build_regressor(settings, variance) for settings in settings_grid
            ]
            if forest_groups:
                forests = [
                    group[index].as_model(spark, regressor)
                    for group, regressor in zip(forest_groups, regressors, strict=True)
                ]
            else:
                with cached(
                    layout.with_inputs(_placed(rows, row_count), stages).select(
                        "_inputs", "parked"
                    )
                ) as train_df:
                    forests = [
                        (regressor.fit(train_df), None) for regressor in regressors
                    ]
            return [
                cls(PipelineModel([horizon_stage, *stages, forest]), layout, flat)
                for forest, flat in forests
            ]

        # Leave heap headroom for a horizon with different rows, which may be fitted concurrently.
        return run_concurrently(
            spark, build_models, range(len(horizons)), FIT_HEAP_BYTES * 3 // 2
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HorizonModel":
        """Load the latest model published at ``path``. It is read eagerly, so it stays usable after being replaced."""
        metadata = OutputDirectory(spark, path).notes()
        pipeline, flat = _read_pipeline(
            spark, path, metadata["model_id"], metadata.get("is_flat", False)
        )
        return cls(pipeline, InputLayout(**metadata["layout"]), flat)

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the pipeline at ``path``, with its ordered feature names in the metadata."""
        output = OutputDirectory(spark, path)
        staging_path = output.new_draft()
        self.pipeline.save(staging_path)
        metadata = {
            "model_id": uuid.uuid4().hex,
            "inputs": self.layout.names,
            "layout": asdict(self.layout),
        }
        output.publish(
            staging_path, metadata | {"is_flat": True} if self.flat else metadata
        )

    @property
    def forest(self) -> RandomForestRegressionModel:
        """The random forest, which is the last pipeline stage."""
        return self.pipeline.stages[-1]

    def with_inputs(self, rows: DataFrame) -> DataFrame:
        """Add the ``_inputs`` vector to rows that need no horizon filtering or aggregation, such as requests."""
        return _with_dense_inputs(
            self.layout.with_inputs(rows, self.pipeline.stages[1:-1])
        )

    def transform(self, slots: DataFrame) -> DataFrame:
        """Apply the pipeline to a batch of slots, sorting similar rows together and using dense vectors for speed."""
        horizon_stage, *feature_stages, forest = self.pipeline.stages
        rows = horizon_stage.transform(slots).sortWithinPartitions(
            "_row.hour_no", "_row.bk_total"
        )
        return forest.transform(
            _with_dense_inputs(PipelineModel(feature_stages).transform(rows))
        )

    def predict(self, rows: DataFrame, name: str = "predicted") -> DataFrame:
        """Add the untruncated prediction to batch or streaming rows already prepared for the horizon."""
        if self.flat:
            return rows.withColumn(name, self.flat_prediction(rows, lit(True)))
        return (
            self.forest.transform(self.with_inputs(rows))
            .drop("_inputs")
            .withColumnRenamed("predicted", name)
        )

    def flat_prediction(self, rows: DataFrame, condition: Column) -> Column:
        """Build the :meth:`predict` column from the ``flat`` forest. Rows failing ``condition`` skip it and get null."""
        fill_values = zip(self.layout.columns, self.layout.stand_ins, strict=True)
        feature_exprs = (
            f"coalesce(double({name}), {value}D)" if name in rows.columns else "0D"
            for name, value in fill_values
        )
        flag_no = (
            holiday_index(self.layout.holidays)
            if "holiday_name" in rows.columns
            else lit(None).cast("int")
        )
        return self.flat.prediction(
            when(condition, array(*map(expr, feature_exprs))), flag_no
        )


def _with_dense_inputs(rows: DataFrame) -> DataFrame:
    """Convert ``_inputs`` to a dense vector. With a sparse one, every tree node would have to search for its feature."""
    return rows.withColumn("_inputs", array_to_vector(vector_to_array("_inputs")))


def _placed(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort deterministically. Spark ML samples by row position, so a seed alone isn't reproducible.

    Similar rows are sorted together because they reach the same nodes, which keeps those histograms in the CPU cache.
    """
    num_partitions = math.ceil(math.sqrt(row_count / MIN_ROWS_PER_TASK))
    return rows.repartition(num_partitions, "site_id", "ts").sortWithinPartitions(
        "bk_total", "hour_no", "site_id", "ts"
    )


def _fit_forests(
    rows: DataFrame,
    layout: InputLayout,
    inputs: Sequence[Sequence[str]],
    row_count: int,
    label_variance: float,
    settings_grid: Sequence[ForestSettings],
) -> list[list[Forest]]:
    """Fit a forest per grid entry and feature set in ``inputs``, or none if the data is small enough for Spark ML."""
    if row_count <= MAX_ROWS_FOR_SPARK_ML:
        return []
    flag_no = holiday_index(layout.holidays).alias("flag_no")
    numeric_columns = [[f"_{name}" for name in names] for names in inputs]
    train_df = rows.withColumn("_row", struct(*layout.columns)).select(
        "site_id", "ts", *map(expr, layout.filled), flag_no, "parked"
    )
    forests = []
    forest_cache = {}
    flag_count = len(layout.holidays)
    for settings in settings_grid:
        # A shallower forest is a truncated deeper one, so settings that differ only in depth share one training run.
        depth = max(
            other.max_depth
            for other in settings_grid
            if replace(other, max_depth=settings.max_depth) == settings
        )
        regressor = _build_regressor(settings, label_variance)
        deepest_settings = replace(settings, max_depth=depth)
        if deepest_settings not in forest_cache:
            forest_cache[deepest_settings] = grow_forest(
                train_df,
                numeric_columns,
                flag_count,
                row_count,
                deepest_settings,
                regressor.getMinInfoGain(),
            )
        forests.append(forest_cache[deepest_settings])
    return forests


def _build_regressor(
    settings: ForestSettings, label_variance: float
) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="_inputs",
        labelCol="parked",
        predictionCol="predicted",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy=str(float(settings.input_share)),
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        minInfoGain=round(settings.min_gain_share * label_variance, 6),
        seed=settings.seed,
        cacheNodeIds=True,
        maxMemoryInMB=HISTOGRAM_MB,
    )


@lru_cache(maxsize=8)
def _read_pipeline(
    spark: SparkSession, path: str, _model_id: str, is_flat: bool
) -> tuple[PipelineModel, FlatForest | None]:
    """Read a saved pipeline. Each save's unique ``_model_id`` is in the cache key, so a session reads it only once."""
    pipeline = PipelineModel.read().session(spark).load(path)
    nodes_path = (
        f"{path}/stages/{len(pipeline.stages) - 1}_{pipeline.stages[-1].uid}/data"
    )
    return pipeline, FlatForest.of(spark.read.parquet(nodes_path)) if is_flat else None


def sort_for_cache_locality(rows: DataFrame) -> DataFrame:
    """Sort each partition for scoring. Similar rows reach the same nodes, which then stay in the CPU cache."""
    return rows.sortWithinPartitions("hour_no", "bk_total")


def predict_by_horizon(
    rows: DataFrame, models: Mapping[str, HorizonModel]
) -> DataFrame:
    """Add ``predicted`` in one pass, using the model for each row's ``forecast_type``; null if there is none.

    All feature vectors are assembled first. The forests then collapse into one conditional expression, so each row is
    scored only by its own horizon's forest.
    """
    scored_df = rows
    spark_ml_models = {
        horizon: model for horizon, model in models.items() if not model.flat
    }
    for horizon, model in spark_ml_models.items():
        scored_df = model.with_inputs(scored_df).withColumnRenamed(
            "_inputs", f"_{horizon}"
        )
    for horizon, model in spark_ml_models.items():
        scored_df = model.forest.transform(
            scored_df.withColumnRenamed(f"_{horizon}", "_inputs")
        )
        scored_df = scored_df.drop("_inputs").withColumnRenamed(
            "predicted", f"_{horizon}"
        )
    predictions = []
    for horizon, model in models.items():
        matches_horizon = col("forecast_type") == horizon
        predictions.append(
            model.flat_prediction(rows, matches_horizon)
            if model.flat
            else when(matches_horizon, col(f"_{horizon}"))
        )
    predicted = coalesce(*predictions, lit(None).cast("double"))
    return scored_df.withColumn("predicted", predicted).drop(
        *(f"_{horizon}" for horizon in spark_ml_models)
    )
