import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, which must not affect wall-clock times."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
