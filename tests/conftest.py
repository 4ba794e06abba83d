import os

import pytest

from lotcast.models.settings import ForestSettings
from lotcast.plans.training.horizons import horizon_models_train, load_models
from lotcast.session import create_session_builder
from tests.awkward import generate_edge_case_tables
from tests.helpers import deliver


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with daylight saving, which must not affect any result."""
    session = (
        create_session_builder("lotcast tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return deliver(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize over the sample tables and small synthetic tables of schema-valid edge cases."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small_forest():
    """Return lightweight forest settings for tests that don't depend on model accuracy."""
    return ForestSettings(trees=8, max_depth=5)


@pytest.fixture(scope="session")
def training(spark, sample_dir, tmp_path_factory):
    """Train once on the sample tables with default settings and return the model directory and report."""
    model_path = str(tmp_path_factory.mktemp("models"))
    return model_path, {
        row.forecast_type: row
        for row in horizon_models_train(spark, sample_dir, model_path).collect()
    }


@pytest.fixture(scope="session")
def model_dir(training):
    return training[0]


@pytest.fixture(scope="session")
def models(spark, model_dir):
    return load_models(spark, model_dir)
