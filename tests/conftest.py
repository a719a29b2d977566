import os
import tempfile

import pytest

from lakeshore.session import build_session


def pytest_configure(config):
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")


@pytest.fixture(scope="session")
def spark():
    # A private checkpoint folder is set only when the environment names none.
    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_DIR"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="lakeshore-test-")
    session = build_session("local[4]", shuffle_partitions=4, app="lakeshore-tests", extra=extra)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="lakeshore-scratch-")
