"""Shared fixtures for the Spark session and the test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spendcast.session import create_session
from spendcast.sources.warehouse import Warehouse
from tests import small_tables

pytest.register_assert_rewrite("tests.compare")

# The suite runs thousands of tiny jobs, so runtime is dominated by compilation, plan descriptions and file creation.
_LOW_OVERHEAD_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
        " -Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "50",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", spark_conf | _LOW_OVERHEAD_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The smallest generated dataset."""
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """A generated dataset large enough to span multiple tasks."""
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small tables that consist mostly of edge cases."""
    return small_tables.write(
        tmp_path_factory.mktemp("odd"), small_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Empty tables and a single stored model."""
    return small_tables.write(
        tmp_path_factory.mktemp("empty"), small_tables.make_empty_tables()
    )


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "target"))


@pytest.fixture
def sample(spark: SparkSession, sample_dir: str) -> Warehouse:
    return Warehouse(spark, sample_dir)


@pytest.fixture
def odd(spark: SparkSession, odd_dir: str) -> Warehouse:
    return Warehouse(spark, odd_dir)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """A function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def _generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
