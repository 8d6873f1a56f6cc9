import os
from pathlib import Path

import pytest

from tallyhouse import create_session
from tallyhouse.session import CHECKPOINT_DIR_SETTING
from tests.support import Site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory with samples of all landed tables, small enough to verify with DuckDB or plain Python."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def site(spark, tmp_path) -> Site:
    return Site(spark, tmp_path)
