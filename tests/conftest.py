from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward, support


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return support.start_session()


@pytest.fixture
def warehouse(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new temporary directory and returns its path."""
    return lambda **tables: support.write_warehouse(
        tmp_path_factory.mktemp("warehouse"), **tables
    )


@pytest.fixture
def output(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(tmp_path_factory.mktemp("output"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return support.write_warehouse(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return support.write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return support.sample_folder("sf0.01")


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to mimic query plans for large data."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with support.settings(spark, conf):
        yield
