"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from joinwave.session import build_session
from joinwave.settings import BROADCAST_BYTES, HOT_VALUE_ROWS
from joinwave.sources.store import ResultStore
from tests.helpers import settings

# Low thresholds that make a few rows exercise the code paths for large, skewed tables.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES.key: 2000,
    HOT_VALUE_ROWS.key: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    # These paths have many more stages, each of which would take longer to compile than to run.
    "spark.sql.codegen.wholeStage": False,
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}

# Neither keys nor Bloom filters are broadcast, and moderately frequent values are salted.
NO_BROADCAST_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    BROADCAST_BYTES.key: 0,
    HOT_VALUE_ROWS.key: 200,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "joinwave-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, for which the JVM's optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    """Run a test with the default thresholds, and again with the large-data settings."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield request.param


@pytest.fixture
def store(spark, tmp_path) -> ResultStore:
    return ResultStore(spark, str(tmp_path / "store"))
