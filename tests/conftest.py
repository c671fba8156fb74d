import os

import pytest

from shoppulse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session(master="local[*]", app_name="shoppulse-tests", shuffle_partitions=8,
                      extra={"spark.sql.session.timeZone": "UTC", "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
