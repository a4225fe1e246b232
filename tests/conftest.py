"""Shared fixtures for the Spark session and test data folders."""

import os
import sys

import pytest

from payoutlake.operators.skew import ROWS_PER_TASK_CONF
from payoutlake.session import build_session, session_settings
from payoutlake.sources.warehouse import Warehouse
from tests.odd_feed import write_edge_case_feed

# Tests run many short queries and write many small files, so use only the C1 JIT compiler and spawn processes cheaply.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=vfork"] if sys.platform == "linux" else []),
)

# On a few hundred rows, memory page allocation and code generation take longer than the query itself.
SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", SMALL_DATA_SETTINGS | settings)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_feed(folder)
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force large-data code paths: lower the hot-key threshold and disable auto-broadcast and partition coalescing."""
    settings = {
        ROWS_PER_TASK_CONF: "6",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def generated_code(spark):
    with session_settings(
        spark,
        {
            "spark.sql.codegen.wholeStage": "true",
            "spark.sql.codegen.factoryMode": "FALLBACK",
        },
    ):
        yield


@pytest.fixture
def far_from_utc(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        yield
