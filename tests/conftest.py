"""Shared Spark session and data directory fixtures."""

import os

import pytest

from reviewflow.reporting import enable_reports
from reviewflow.session import build_session
from tests.support.odd_rows import EDGE_CASE_TABLES
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Session with a non-UTC time zone and Turkish locale, to catch dependence on either."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": "-Duser.language=tr -Duser.country=TR",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    enable_reports()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Data directory with a few hundred sample reviews."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Data directory with a few thousand sample reviews, enough to train a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Data directory with small edge-case tables: nulls, duplicates, ties and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Data directory parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
