import os
from functools import cache

import pytest

from parapet.session import build_session
from tests.awkward import generate_edge_case_tables, write_tables
from tests.brute.world import ReferenceDataset


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the jobs on this folder of TEST_DATA_DIR instead",
    )


def pytest_generate_tests(metafunc):
    if "world" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", None) or ["awkward"]
        metafunc.parametrize("world", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Perth",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Return a function that resolves a dataset name to its directory."""

    @cache
    def get_data_dir(name):
        if name in ("awkward", "empty"):
            return write_tables(
                tmp_path_factory.mktemp(name),
                **(generate_edge_case_tables() if name == "awkward" else {})
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], name)

    return get_data_dir


@pytest.fixture(scope="session")
def worlds(tables):
    return cache(lambda name: ReferenceDataset(tables(name)))


@pytest.fixture
def world(request, worlds):
    return worlds(request.param)


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that doesn't exist yet."""
    return tmp_path / "out"


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test, restoring it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
