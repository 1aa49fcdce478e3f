"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from smeltery.session import build_session
from smeltery.storage.warehouse import Warehouse
from tests.support import odd_data
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with daylight saving time to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/New_York",
        # The suite runs thousands of tiny jobs, so JIT compilation and checksum file writes dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "3g",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task so tests can simulate executor loss.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"Set TEST_DATA_DIR to the folder that holds the sample {name}")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_folder():
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder():
    return get_sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_data.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def folder(request):
    """Parametrize a test over the sample, edge-case and empty data folders."""
    return request.getfixturevalue(f"{request.param}_folder")
