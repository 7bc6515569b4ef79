import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from ledgerlake.session import build_session
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")
    s = build_session("local[4]", app_name="ledgerlake-tests", shuffle_partitions=4,
                      extra={"spark.driver.memory": "8g", "spark.checkpoint.dir": scratch})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d
