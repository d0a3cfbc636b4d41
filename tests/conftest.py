import os
import tempfile

import pytest

from storeledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("storeledger-tests", master="local[*]", shuffle_partitions=8,
                      extra={"spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="storeledger-tests-")
        s.conf.set("spark.checkpoint.dir", folder)
        s.sparkContext.setCheckpointDir(folder)
    yield s


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
