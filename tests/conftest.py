"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from cuadre.session import build_session
from cuadre.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_rows
from tests.support import LARGE_DATA_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # DST skips midnight once a year in this time zone, which must not affect results.
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Write the edge-case tables from :mod:`tests.awkward` and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture
def as_if_large(spark):
    """Force the code paths used for tables too large to broadcast or sort in a single task."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
