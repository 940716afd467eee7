"""Shared fixtures: Spark session, inputs with edge cases and brute-force expected results."""

import os
from pathlib import Path

import pytest

from landloom.session import build_session
from landloom.storage import Folder
from tests.brute_force import Expected
from tests.odd_rows import copy_with_edge_case_rows


def pytest_addoption(parser):
    parser.addoption(
        "--inputs", help="check the queries on this input folder, as it is"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def plain_inputs(request, test_data) -> str:
    return request.config.getoption("--inputs", None) or str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def inputs(request, test_data, tmp_path_factory) -> str:
    inputs_override = request.config.getoption("--inputs", None)
    return inputs_override or copy_with_edge_case_rows(
        test_data / "sf0.01", tmp_path_factory.mktemp("inputs")
    )


@pytest.fixture(scope="session")
def expected(inputs) -> Expected:
    return Expected(inputs)


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))
