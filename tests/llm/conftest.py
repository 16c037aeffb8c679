import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def spark():
    from payscope.session import get_spark

    return get_spark("local[4]", shuffle_partitions=8, scratch_dir=tempfile.mkdtemp(prefix="payscope-llm-"))


@pytest.fixture(scope="session")
def tables():
    """The folder with the smallest sample tables."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
