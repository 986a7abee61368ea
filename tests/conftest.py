"""Shared fixtures for the Spark session and test archives."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from jobtide.plans.warehouse import Landing, Warehouse
from jobtide.session import SHARED_FOLDER_SETTING, build_session
from tests.awkward import make_edge_case_tables
from tests.rows import write_archive


def sample_folder(name: str) -> str:
    """Return a sample data directory, or skip the calling test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


class Archives(dict):
    """Resolves the realistic archive lazily, so tests on synthetic data do not require it."""

    def __missing__(self, name: str) -> str:
        return sample_folder({"realistic": "sf0.01"}[name])


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and daylight saving time expose any time zone dependence.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def archives(tmp_path_factory) -> dict[str, str]:
    """Return the paths of the realistic, edge-case and empty archives."""
    return Archives(
        awkward=write_archive(
            tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
        ),
        empty=write_archive(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
