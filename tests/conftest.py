"""Shared fixtures for the Spark session and data directories."""

import os
from pathlib import Path

import pytest

from stockwarden.session import create_session, settings
from tests.feeds import generate_random_feeds, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    """Write the raw tables from ``generate_random_feeds`` and return their directory."""
    return write_feeds(tmp_path_factory.mktemp("tangled"), **generate_random_feeds())


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins run as they would on large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
