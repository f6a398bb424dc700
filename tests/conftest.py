"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest

from tablekit.operators.joins import BROADCAST_BYTES_SETTING
from tablekit.session import build_session, default_settings
from tablekit.sources.tables import SCHEMAS
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # An unusual UTC offset (+05:45) exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Allow two attempts per task so that tests can inject a failure into the first.
    session = build_session("tablekit-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    thresholds = {
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, thresholds):
        yield
