"""Shared fixtures for the Spark session and an empty data lake."""

from contextlib import ExitStack

import pytest

from rainshed import Lake, get_session
from rainshed.session import using_settings


@pytest.fixture(scope="session")
def spark():
    """Create a session with DST and a half-hour UTC offset to catch time zone dependencies."""
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            using_settings(spark, {name: value})
        )
