"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests import odd_market
from tests.builders import export_tables
from tickcast.session import build_session
from tickcast.sources.store import Store

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with a half-hour-offset time zone and small Arrow batches. Neither should affect results."""
    overrides = {
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+AlwaysPreTouch",
        # Listing a few dozen local directories is faster on the driver than in a separate Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return export_tables(tmp_path_factory.mktemp("odd"), **odd_market.tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return export_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "a store"))
