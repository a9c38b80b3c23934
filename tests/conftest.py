import os
import time

import pytest

from provmesh.session import build_session


# Collected timestamps are compared as UTC wall-clock values.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="provmesh-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return f"{data_root}/sf0.01"
