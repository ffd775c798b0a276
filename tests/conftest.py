import tempfile

import pytest

from clickscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="clickscope-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) \
            and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickscope-tests-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="clickscope-test-")
