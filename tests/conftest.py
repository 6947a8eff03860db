import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from marketlens.session import build_session
    session = build_session("local[4]", "marketlens-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="marketlens-tests-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(tables_root(), "odd")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.oracle import duckdb_views
    return duckdb_views(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    from tests.oracle import duckdb_views
    return duckdb_views(odd)
