"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from holdfast.schema import TABLES
from holdfast.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_input

TEST_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "3",
    # Otherwise AQE would coalesce small inputs into one partition and hide bugs that only appear across partitions.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Results must not depend on the time zone, so the tests run in one with a UTC offset and daylight saving time.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables, with 15,000 subscriber rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small tables with nulls, ties, duplicates and boundary values, each in two files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in generate_edge_case_tables().items():
        for part in range(2):
            write_input(data_dir, table, rows[part::2], part)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_input(data_dir, table, [])
    return str(data_dir)
