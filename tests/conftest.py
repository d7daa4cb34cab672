import os

import pytest

from lexicluster.session import build_session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "lexicluster-tests",
                            {"spark.sql.shuffle.partitions": "8",
                             "spark.default.parallelism": "4",
                             "spark.driver.memory": "4g",
                             # A fresh folder, so that nothing an earlier run saved is found.
                             "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
