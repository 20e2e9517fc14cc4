import os
from pathlib import Path

import pytest

from tests.support.dataset import Dataset
from tests.support.plane import GeometryEngine
from tideline.runtime import session_builder


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that the query tests read",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--dataset")
    )


@pytest.fixture(scope="session")
def plane(spark):
    return GeometryEngine(spark)


@pytest.fixture(scope="session")
def data(data_dir, plane):
    return Dataset(data_dir, plane)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config options for one test. They are unset on teardown."""
    changed_keys = set()

    def set_conf(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
            changed_keys.add(key)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)
