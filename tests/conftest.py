import os
import tempfile
import time

import pytest

from eventide.session import build_session


# Collected timestamps are rendered in the process zone; the data is UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="eventide-tests",
        spark__sql__shuffle__partitions="8",
        spark__ui__showConsoleProgress="false",
    )
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
