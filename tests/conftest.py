import os
from pathlib import Path

import pytest

from fleetring.scale.blocks import BLOCK_ROWS_SETTING
from fleetring.session import build_session
from tests.brute_force.basics import Fleet
from tests.odd_fleet import make_edge_case_tables, write_tables

TINY_BLOCK_ROWS = 40


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.stage.maxConsecutiveAttempts": "100",
        # Use an unusual time zone to catch jobs that assume the session time zone is UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Return a session with a tiny block size, so even small keys are split into blocks like skewed keys."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, TINY_BLOCK_ROWS)
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory):
    return Fleet(
        write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1))
    )


@pytest.fixture
def make_fleet(tmp_path_factory):
    """Return a factory that writes lists of rows, keyed by table name, and loads them as a Fleet."""
    return lambda **tables: Fleet(
        write_tables(tmp_path_factory.mktemp("fleet"), tables)
    )
