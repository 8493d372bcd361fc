"""Fixtures shared by all tests."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tarnhouse import Namespace, Table, build_session
from tarnhouse.schemas import create_dataframe
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # The tests run thousands of tiny, similar jobs on a local disk.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return str(folder)


@pytest.fixture
def namespace(spark: SparkSession, tmp_path: Path) -> Namespace:
    return Namespace(
        spark, (tmp_path / "warehouse").as_uri(), f"t{uuid.uuid4().hex}"
    ).create()


@pytest.fixture
def table(namespace: Namespace) -> Table:
    return namespace.table("records")


@pytest.fixture
def frame(spark: SparkSession):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: create_dataframe(spark, rows, schema)
