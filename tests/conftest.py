import os
import tempfile

import pytest

from supplymart.session import build_session

# Folder holding sf0.001, sf0.01 and sf0.1; every test process sets it.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="supplymart-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="supplymart-ckpt-"))
    if session.conf.get("supplymart.output.dir", None) is None:
        session.conf.set("supplymart.output.dir", tempfile.mkdtemp(prefix="supplymart-out-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")
