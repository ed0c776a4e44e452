import os
from pathlib import Path

import pytest
from tests.support.tables import setting
from voxelmill.operators.slabs import SLAB_VOXELS_SETTING
from voxelmill.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        # The tests run many tiny jobs, so the optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a time zone with daylight saving to verify that timezone-naive timestamps are not converted.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = (
        session_builder("voxelmill-tests")
        .master("local[4]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample studies sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])
