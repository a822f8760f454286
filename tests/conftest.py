import os

import pytest

from riskloom.operators.slices import MIN_SLICE_ROWS_CONF
from riskloom.session import build_session
from tests.support import new_session_with_conf, write_extract
from tests.unruly import write_edge_case_extract

SESSION_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("riskloom-tests", "local[*]", SESSION_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that slices even 20-row groups and uses a time zone where DST transitions skip midnight."""
    return new_session_with_conf(
        spark,
        {MIN_SLICE_ROWS_CONF: "3", "spark.sql.session.timeZone": "America/Santiago"},
    )


@pytest.fixture(scope="session")
def smallest_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory):
    return write_edge_case_extract(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def almost_empty_dir(tmp_path_factory):
    """Write an extract that is empty except for the one validation score the policy requires."""
    score = {"id": 1, "model": "champion", "split": "val", "y": 0, "y2": -1, "p": 0.5}
    return write_extract(tmp_path_factory.mktemp("empty"), scored=[score])
