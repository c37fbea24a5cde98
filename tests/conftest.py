"""Shared fixtures for the Spark session, an empty lake and the source table directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from caretables.plans import merging
from caretables.session import build_session
from caretables.sources.lake import Lake
from tests.odd_tables import EdgeCaseTableGenerator

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session with a time zone far from UTC, to expose time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
        # Generated code processes too few rows in tests to justify the overhead of the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the source tables at the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Generate a directory of small source tables containing edge-case rows."""
    output_dir = tmp_path_factory.mktemp("odd")
    EdgeCaseTableGenerator(seed=1).write(output_dir)
    return output_dir


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing so that small inputs are spread across partitions like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def large_tables(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make merges treat every batch as too large to broadcast."""
    monkeypatch.setattr(merging, "BROADCAST_BYTES", 0)
