"""Shared pytest fixtures for the Spark session and input directories."""

from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from packyard.session import build_session
from tests.messy import generate_messy_tables
from tests.support import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session in a time zone with DST, which must not affect any result."""
    session_dir = tmp_path_factory.mktemp("session")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(session_dir / "shared"),
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Europe/Tallinn",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    java_system = session.sparkContext._jvm.java.lang.System
    java_system.setProperty("derby.stream.error.file", str(session_dir / "derby.log"))
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def extracts(spark: SparkSession, tmp_path) -> Callable[..., str]:
    """Return a factory that writes extracts to a new directory, leaving omitted tables empty."""
    counter = count()
    return lambda **tables: write_extracts(
        tmp_path / f"extracts-{next(counter)}", **tables
    )


@pytest.fixture(scope="session")
def messy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small extracts with nulls, ties, duplicates, orphaned rows, cycles and skewed keys."""
    return write_extracts(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write extracts in which every table is empty."""
    return write_extracts(tmp_path_factory.mktemp("empty"))
