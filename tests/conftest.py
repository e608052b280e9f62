from __future__ import annotations

import os

import pytest

from matinee.session import build_session
from matinee.sources.scratch import discarding_scratch
from tests.awkward import write_edge_case_tables
from tests.building import TOKEN, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    """A SparkSession in a time zone with daylight saving, which must not affect any result."""
    # Python workers inherit the environment in which the session starts.
    os.environ["FILM_SERVICE_TOKEN"] = TOKEN
    session = build_session(
        "matinee-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.executorEnv.PYTHONPATH": str(pytestconfig.rootpath),
            # Low enough to trigger hot-key splitting on small test tables.
            "spark.matinee.smallestHotGroup": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with discarding_scratch(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling(spark):
    """A SparkSession with automatic broadcast joins disabled, to simulate very large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def spread(spark):
    """Like ``shuffling``, but with AQE partition coalescing also disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
