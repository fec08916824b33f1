"""Fixtures for the training-data operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fleetwright.llm.frames import TASK_RECORDS_KEY
from tests.support import session_settings


@pytest.fixture(params=["as usual", "in small tasks"])
def any_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the defaults, then with many blocks and buckets, a low hot key threshold and no broadcasts."""
    use_small_tasks = request.param == "in small tasks"
    if use_small_tasks:
        request.getfixturevalue("at_scale")
    with session_settings(spark, {TASK_RECORDS_KEY: "400"} if use_small_tasks else {}):
        yield
