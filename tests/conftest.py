"""Fixtures for a shared Spark session, a fresh lake per test, and the test data directories."""

from __future__ import annotations

import pytest

from ledgerlake.lake import Lake
from ledgerlake.session import build_session
from tests.data_folders import copy_sample_data, damage

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session that retries failed tasks once and uses a non-UTC time zone to expose time zone bugs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir} -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def at_scale(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate query plans for large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return copy_sample_data(tmp_path_factory.mktemp("odd"), damage)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return copy_sample_data(
        tmp_path_factory.mktemp("empty"), lambda _, table: table.slice(0, 0)
    )
