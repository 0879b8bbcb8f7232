import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from sitefeatures.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[*]", shuffle_partitions=8, driver_memory="8g")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")
