from __future__ import annotations

import os

import pytest

from citygrain.session import build_session
from tests.small_city import build_small_city

# The event log is used for task row counts. Exclude these events, which contain full query plans and would bloat it.
SQL_EVENT = "org.apache.spark.sql.execution.ui.SparkListenerSQL"
BULKY_EVENTS = ("ExecutionStart", "AdaptiveExecutionUpdate")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that whole queries run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"{SQL_EVENT}{event_type}" for event_type in BULKY_EVENTS
        ),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables")
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def small_city(tmp_path_factory) -> str:
    return build_small_city(tmp_path_factory.mktemp("small_city"))


@pytest.fixture(params=["small_city", "data_dir"])
def tables(request) -> str:
    """Provide the generated dataset, then the external one, for queries without a SQL definition."""
    return request.getfixturevalue(request.param)
