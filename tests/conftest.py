import os
import tempfile

import pytest

from sectorscope.session import local_session

DATA = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A data folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) below TEST_DATA_DIR."""
    return os.path.join(DATA, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs (never cleaned by removing paths)."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
