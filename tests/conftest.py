"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from gemtally.session import build_session, session_settings
from gemtally.settings import BLOCK_ROWS, BROADCAST_ROWS
from gemtally.sources.tables import ALL_TABLES
from gemtally.storage import SharedPath
from tests.awkward import generate_edge_case_tables
from tests.building import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Hours and days must be computed in UTC even when the session time zone is UTC+05:45.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("gemtally-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    for table, rows in generate_edge_case_tables().items():
        write_table(folder, table, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        write_table(folder, table, [])
    return str(folder)


@pytest.fixture
def data_dir(request):
    """Return the data directory selected by indirect parametrisation."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder(spark, tmp_path):
    """Return an output path that doesn't exist yet."""
    return SharedPath(spark, str(tmp_path / "output"))


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so a few hundred rows exercise the hot-key and large-lookup code paths."""
    thresholds = {
        BLOCK_ROWS.key: 20,
        BROADCAST_ROWS.key: 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, thresholds):
        yield
