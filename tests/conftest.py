"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reusetrace.plans.chunks import CHUNK_ROWS_SETTING
from reusetrace.sources.files import locate
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import settings

# On tiny inputs, the optimising JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    # Hadoop spawns a process for every local file, and checksums would double the file count.
    locate(session, "file:/")[0].setWriteChecksum(False)
    yield session
    session.stop()


@pytest.fixture
def small_chunks(spark):
    """Exercise large-input code paths on a few hundred rows: many chunks, shards, no broadcast."""
    with settings(
        spark, {CHUNK_ROWS_SETTING: 32, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return directory


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    directory = tmp_path_factory.mktemp("empty")
    write_empty_tables(directory)
    return directory
