"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Use few partitions for small tables, but keep multiple tasks on both sides of a shuffle."""
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.fixture(scope="session")
def sample_folder(samples) -> str:
    return str(samples / "sf0.01")
