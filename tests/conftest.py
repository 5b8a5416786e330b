from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.building import write_tables
from tests.comparing import Oracle
from tests.sessions import (
    LARGE_DATA_SETTINGS,
    JobRunner,
    local_session,
    session_with_settings,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def large_spark(spark: SparkSession) -> SparkSession:
    """Return a session configured so that small tables exercise the large-data code paths."""
    return session_with_settings(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(params=["small", "as if large"])
def any_spark(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    return session_with_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "as if large" else {}
    )


@pytest.fixture(scope="session")
def sample() -> Oracle:
    return Oracle(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Oracle:
    return Oracle(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Oracle:
    return Oracle(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def runs(
    request: pytest.FixtureRequest, spark: SparkSession, sample, awkward, empty
) -> Iterator[JobRunner]:
    """Eagerly start the job runs specified by the selected tests' ``job`` and ``data`` parameters."""
    oracles = {"sample": sample, "awkward": awkward, "empty": empty}
    sessions = {
        data: session_with_settings(
            spark, LARGE_DATA_SETTINGS if data == "awkward" else {}
        )
        for data in oracles
    }
    with JobRunner(sessions, oracles) as runner:
        for item in request.session.items:
            if "run" in item.fixturenames:
                runner.start(item.callspec.params["job"], item.callspec.params["data"])
        yield runner


@pytest.fixture
def run(runs: JobRunner, job: str, data: str):
    """Return the completed run for the test's ``job`` and ``data`` parameters."""
    return runs.finished(job, data)
