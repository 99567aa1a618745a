import os

import pytest

from tallyshelf.operators import change_log, long_runs, ordered, skew
from tallyshelf.session import build_session
from tests.support.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support.compare", "tests.support.memory_probe")


@pytest.fixture(scope="session")
def spark():
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.debug.maxToStringFields": "1000",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["shop_tables", "awkward_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small inputs still run as multiple tasks."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def salted_joins(configure, monkeypatch):
    """Force small joins onto the salted code path used for large, skewed inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the thresholds so a name with a few dozen commands uses the hot-key code path."""
    monkeypatch.setattr(skew, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(ordered, "BLOCK_BITS", 4)
    monkeypatch.setattr(change_log, "SHORT_RUN", 3)
    monkeypatch.setattr(long_runs, "LANE_VALUES", 4)
