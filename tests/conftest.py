import os
import tempfile

import pytest

from fleetbook.session import build_session, checkpoint_dir


def data_dir(scale: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "fleetbook-tests", {"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetbook-test-ckpt-"))
    checkpoint_dir(s)
    yield s


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="fleetbook-test-")
