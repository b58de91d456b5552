"""Shared fixtures. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import connect
from tests.support.rows import write_tables
from wattledger.session import build_session
from wattledger.storage import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Thousands of tiny plans run once each, so full JIT optimisation costs more than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use neither UTC nor the market time zone, to expose any reliance on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def duck(data_dir):
    with connect(data_dir) as connection:
        yield connection


@pytest.fixture
def space(spark, tmp_path):
    return Workspace.at(spark, str(tmp_path / "work space"))


@pytest.fixture
def setting(spark):
    """Yield a function that sets a Spark session config for the duration of one test."""
    modified_keys = []

    def set_conf(key, value):
        modified_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)
