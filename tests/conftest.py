"""Fixtures shared by the tests."""

import pytest
from pyspark.sql import SparkSession

from cohortline import Inputs, Model, Warehouse, read_inputs
from cohortline.session import build_session
from tests import samples, tangled_tables
from tests.support import data_dir
from tests.task_metrics import event_log_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        **event_log_settings(tmp_path_factory.mktemp("events")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def sample(spark) -> Model:
    """Build the model from the sample data whose expected results were computed by hand."""
    return Model(Inputs(lambda source: samples.table(spark, source)))


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    return tangled_tables.write(
        tmp_path_factory.mktemp("tangled"), tangled_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def tangled(spark, tangled_dir) -> Inputs:
    return read_inputs(spark, tangled_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return tangled_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["realistic", "tangled", "empty"])
def folder(request, tangled_dir, empty_dir) -> str:
    """Return the input directory of each parametrized test dataset."""
    dataset_dirs = {
        "realistic": data_dir("sf0.01"),
        "tangled": tangled_dir,
        "empty": empty_dir,
    }
    return dataset_dirs[request.param]
