import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir):
    """The small lake folder most tests read."""
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from ledgermatch.session import build_session
    scratch = tempfile.mkdtemp(prefix="ledgermatch-tests-")
    session = build_session(
        "ledgermatch-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch,
               "spark.driver.memory": "4g",
               "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="ledgermatch-out-")
