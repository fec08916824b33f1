"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetwright import Settings, Workspace
from fleetwright.operators.skew import HOT_KEY_ROWS
from fleetwright.session import build_session
from fleetwright.settings import AS_OF_ENV_VAR
from tests.odd_fleet import generate_edge_case_fleet
from tests.support import NOW, session_settings, write_snapshot

os.environ[AS_OF_ENV_VAR] = NOW.isoformat()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session that allows two attempts per task, to mimic retries on a cluster.

    Its time zone is far from UTC and observes daylight saving time, which must not affect any result.
    """
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample snapshot of a few hundred installs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small snapshot that consists largely of edge cases, and return its path."""
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), generate_edge_case_fleet(seed=1)
    )


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Callable[..., Workspace]:
    """Return a factory that builds a workspace from rows given per table. Omitted tables are empty."""

    def build_workspace(
        settings: Settings = Settings(), **tables: list[dict]
    ) -> Workspace:
        return Workspace(
            write_snapshot(tmp_path / "data", tables), str(tmp_path / "work"), settings
        )

    return build_workspace


@pytest.fixture
def odd_workspace(odd_dir: str, tmp_path: Path) -> Workspace:
    """Create a new workspace backed by the edge-case snapshot."""
    return Workspace(odd_dir, str(tmp_path / "work"))


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths by disabling broadcast joins and lowering the hot key threshold."""
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS: "3"}
    ):
        yield
