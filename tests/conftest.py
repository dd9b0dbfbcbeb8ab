"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tillbook.session import start_session
from tillbook.sources.catalog import create_scratch_catalog_database
from tillbook.sources.dataset import Dataset
from tillbook.sources.relational import Database, scratch_database


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # The tests run many short jobs, which are faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms2g"
        ),
        # By default, every sort and aggregation, however small, would zero a 32 MB memory page.
        "spark.buffer.pageSize": "256k",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        "spark.sql.warehouse.dir": str(tmp_path_factory.getbasetemp() / "warehouse"),
    }
    with start_session(spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Dataset:
    """A sample dataset of about 80 stores, large enough to evaluate estimates and forecasts."""
    return Dataset(spark, get_sample_dir("sf0.01"))


@pytest.fixture(scope="session")
def small_sample(spark: SparkSession) -> Dataset:
    """A sample dataset of a few stores."""
    return Dataset(spark, get_sample_dir("sf0.001"))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """A small edge-case dataset with nulls, ties, duplicates and malformed values."""
    return Dataset(spark, awkward_data.write(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    """A dataset in which every table exists but is empty."""
    return Dataset(
        spark, awkward_data.write(tmp_path_factory.mktemp("empty"), with_rows=False)
    )


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    """An empty landing directory."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def database(spark: SparkSession) -> str:
    """An empty catalog database."""
    return create_scratch_catalog_database(spark)


@pytest.fixture
def relational(spark: SparkSession) -> Database:
    """An empty embedded relational database."""
    return scratch_database(spark)
