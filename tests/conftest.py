import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from sample_tables import data_root


@pytest.fixture(scope="session")
def spark():
    from payscope.session import get_spark

    scratch = tempfile.mkdtemp(prefix="payscope-tests-")
    session = get_spark("local[4]", shuffle_partitions=8, scratch_dir=scratch)
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
