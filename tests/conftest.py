import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark():
    from hoptrace.session import build_session

    s = build_session("local[4]", "hoptrace-tests", {"spark.sql.shuffle.partitions": "8",
                                                      "spark.default.parallelism": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        import tempfile

        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hoptrace-ckpt-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
