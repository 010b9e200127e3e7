"""Shared fixtures: one Spark session, the sample tables, and a small set of messy logs."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from runclock import Profile, Settings, build_session
from runclock.operators.skew import BLOCK_ROWS_SETTING
from runclock.sources.tables import read_table
from tests import golden, messy


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Tests run many short jobs, where the JVM's optimizing JIT only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC "
            "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Tests check query plans for pushed filters, so these must not be truncated.
            "spark.sql.maxMetadataStringLength": "2000",
            # Results must not depend on the session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Return a session that treats even very small groups as skewed and splits them."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "2")
    return session


@pytest.fixture(scope="session")
def pool() -> Iterator[ThreadPoolExecutor]:
    """Yield a thread pool to run small jobs concurrently, as planning dominates their runtime."""
    executor = ThreadPoolExecutor(max_workers=5)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return messy.write(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def golden_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return golden.write(tmp_path_factory.mktemp("golden"))


def _load_profile(spark: SparkSession, data_dir: str) -> Profile:
    lines = read_table(spark, data_dir, "log_lines")
    return Profile.from_lines(lines, Settings.from_folder(spark, data_dir))


@pytest.fixture(scope="session")
def sample_profile(spark: SparkSession, sample_tables: str) -> Profile:
    return _load_profile(spark, sample_tables)


@pytest.fixture(scope="session")
def messy_profile(spark: SparkSession, messy_tables: str) -> Profile:
    return _load_profile(spark, messy_tables)


@pytest.fixture(scope="session")
def golden_profile(spark: SparkSession, golden_tables: str) -> Profile:
    return _load_profile(spark, golden_tables)
