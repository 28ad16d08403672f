import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from orderflow.session import build_session

    session = build_session(
        "orderflow-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="orderflow-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
