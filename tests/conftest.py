import os
import tempfile

import pytest

from cohortlab.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("TZ", "UTC")
    session = build_session("local[4]", app_name="cohortlab-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="cohortlab-test-")
        session.conf.set("spark.checkpoint.dir", path)
        session.sparkContext.setCheckpointDir(path)
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    root = data_root()
    odd = os.path.join(os.path.dirname(root), "odd") if not os.path.isdir(f"{root}/odd") else f"{root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    return odd


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="cohortlab-run-")
