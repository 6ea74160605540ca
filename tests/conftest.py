"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_fleet import EdgeCaseFleetGenerator, write_tables
from tests.support import override_group_limit
from weirwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the C2 JIT compiler: its overhead outweighs the benefit for hundreds of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a zone with daylight saving time and a half-hour offset to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> Path:
    """Return a directory containing a zero-row Parquet file for every table."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {table: [] for table in EdgeCaseFleetGenerator(1).all_tables()},
    )


@pytest.fixture
def tiny_groups(spark):
    """Lower the group size limit so that small inputs exercise the skew-handling code paths."""
    with override_group_limit(spark, 5):
        yield
