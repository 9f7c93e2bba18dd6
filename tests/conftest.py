import os
from pathlib import Path

import pytest

from tallyglass import build_session
from tests.sessions import LOW_THRESHOLD_CONF, create_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "4g",
            # The tests run many small plans, too short-lived to benefit from the optimizing JIT.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # On a local filesystem, default streaming checkpointing spawns many subprocesses.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def crowded(spark):
    """Return a session with low thresholds, so tiny tables exercise the large-table code paths."""
    return create_session(spark, LOW_THRESHOLD_CONF)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
