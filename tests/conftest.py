import os
import sys

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, os.path.dirname(HERE))
sys.path.insert(0, HERE)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from marketlake.session import build_session
    s = build_session("local[4]", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def root():
    return data_root()
