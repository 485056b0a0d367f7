import os
import tempfile

import pytest

from presswatch.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "8g",
    }
    probe = build_session("presswatch-tests", "local[8]", settings)
    if not probe.conf.get("spark.checkpoint.dir", None) and not probe.sparkContext.getCheckpointDir():
        probe.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="presswatch-ck-", dir="/tmp"))
    probe.sparkContext.setLogLevel("ERROR")
    yield probe


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")
