import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding the sf0.001 / sf0.01 / sf0.1 / odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("linecraft-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linecraft-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def workdir() -> str:
    return tempfile.mkdtemp(prefix="linecraft-test-")
