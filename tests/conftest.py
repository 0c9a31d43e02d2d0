"""Shared fixtures for the Spark session and test data directories."""

import pytest

from tests import odd_rows
from tests.support import read_rows, get_shared_data_dir, write_data
from tripcast.session import build_session
from tripcast.sources.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            # On tiny tables, compiling and optimising code takes far longer than running it.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Return a directory of the smallest generated tables, each with edge-case rows appended."""
    return _write_data_with_edge_cases(
        get_shared_data_dir("sf0.001"), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Return a directory in which every table is empty."""
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def medium_data(tmp_path_factory) -> str:
    """Return a directory like ``odd_data``, with enough users to train a model."""
    return _write_data_with_edge_cases(
        get_shared_data_dir("sf0.01"), tmp_path_factory.mktemp("medium")
    )


def _write_data_with_edge_cases(source_dir, output_dir):
    tables = {
        name: read_rows(source_dir, name) + odd_rows.TABLES[name]
        for name in TABLE_SCHEMAS
    }
    return write_data(output_dir, **tables)
