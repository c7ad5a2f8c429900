import os
import tempfile

import pytest

from civicflow.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "civicflow-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="civicflow-checkpoints-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder per test for tables, landing files and checkpoints."""
    return str(tmp_path)


@pytest.fixture(scope="session")
def scratch_root(tmp_path_factory):
    """A folder shared by the examples of one property test run."""
    return str(tmp_path_factory.mktemp("properties"))
