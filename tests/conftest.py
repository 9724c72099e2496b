"""Shared fixtures for the Spark session and test data directories."""

import pytest
from pyspark.sql import SparkSession

from tests.helpers import get_dataset_path, write_tables
from tests.rough_shop import generate_dirty_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session in a time zone with daylight saving, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the path of a dataset with enough sessions to train and evaluate models."""
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Write a small dataset with many dirty rows and edge cases, and return its path."""
    return write_tables(tmp_path_factory.mktemp("rough"), **generate_dirty_tables())
