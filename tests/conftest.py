import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from churnforge.runtime.session import build_session
from tests.support import awkward_tables
from tests.support.settings import LOWEST_LIMITS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("churnforge tests", config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with ties, duplicates, missing values and unusual strings."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def hollow_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of tables whose nullable columns contain only nulls."""
    return awkward_tables.write(tmp_path_factory.mktemp("hollow"), hollow=True)


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def beyond_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    with session_settings(spark, LOWEST_LIMITS):
        yield
