"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from notespan.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.brute.tables import Tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR on which jobs are compared with brute force",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    conf["spark.sql.warehouse.dir"] = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterward."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> str:
    """The directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(request, data_root) -> Tables:
    """Realistic sample tables for a hospital network."""
    subdir = request.config.getoption("--tables", "sf0.01")
    return Tables(os.path.join(data_root, subdir))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Tables:
    """Small synthetic tables with nulls, duplicates, ties, skewed keys and adversarial text."""
    return Tables(
        write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Tables:
    """Tables with no rows."""
    return Tables(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def tables(request) -> Tables:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def large(data_root) -> Tables:
    """Realistic tables with enough labeled rows to evaluate a model."""
    return Tables(os.path.join(data_root, "sf0.1"))


@pytest.fixture(scope="session", params=["sample", "large", "awkward", "empty"])
def model_tables(request) -> Tables:
    return request.getfixturevalue(request.param)
