"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from lodgemart.session import build_session
from tests.tables import MessyDataGenerator, Rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.crossJoin.enabled": "false",
        # Use a large UTC offset to verify that no result depends on the time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_option(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets session options, restoring them after the test."""
    original_values = {}

    def set_for_test(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_for_test
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample dataset of about 1,300 listings."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a dataset like ``sample_dir``, ten times the size."""
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def messy_tables() -> dict[str, Rows]:
    return MessyDataGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), files=2, **messy_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
