import os
import tempfile

import pytest

from orderflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="orderflow-tests-")
    session = build_session("local[4]", "orderflow-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g", "spark.checkpoint.dir": folder})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
