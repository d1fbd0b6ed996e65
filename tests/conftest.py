"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from rowcast.session import build_session
from rowcast.sources.catalog import create_scratch_namespace
from tests.awkward_tables import write_edge_case_tables, write_first_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("rowcast-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward(small, tmp_path_factory) -> str:
    return write_edge_case_tables(small, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory) -> str:
    return write_first_rows(small, tmp_path_factory.mktemp("empty"), 0)


@pytest.fixture(scope="module", params=["usual", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def namespace(spark) -> str:
    return create_scratch_namespace(spark)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for a single test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings):
    """Disable partition coalescing and auto-broadcast joins so small shuffles span multiple tasks, as at scale."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
