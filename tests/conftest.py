import os
from pathlib import Path

import pytest

from tests.support import assert_same_rows
from tests.warehouses import write_edge_case_warehouse, write_warehouse
from tillworks.jobs import JOBS
from tillworks.operators.sizing import BROADCAST_BYTES_KEY
from tillworks.operators.skew import ROWS_PER_SALT_KEY
from tillworks.session import create_session, session_conf


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_warehouse(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory):
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(tmp_path_factory):
    """Return a factory that writes a warehouse from given rows; other tables are empty, except for a full calendar."""
    return lambda **tables: write_warehouse(
        tmp_path_factory.mktemp("warehouse"), **tables
    )


@pytest.fixture
def expect(spark, warehouse):
    """Return a helper that runs the named job on the given tables and asserts its output rows, ignoring order."""
    return lambda job, rows, **tables: assert_same_rows(
        JOBS[job](spark, warehouse(**tables)).collect(), rows
    )


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths (hot key salting, shuffle joins) on tiny tables, in a time zone with DST."""
    conf = {
        ROWS_PER_SALT_KEY: "1",
        BROADCAST_BYTES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with session_conf(spark, conf):
        yield
