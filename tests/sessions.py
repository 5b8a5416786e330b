"""Spark session helpers and a concurrent job runner for tests."""

from __future__ import annotations

import inspect
from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from cityledger import storage
from cityledger.jobs import get_all_jobs
from cityledger.operators.clustering import RANGE_BYTES_SETTING
from cityledger.operators.graph import TASK_LINKS_SETTING
from cityledger.operators.lookup import BROADCAST_LIMIT_SETTING, KEY_SAMPLE_SETTING
from cityledger.operators.neighbours import BLOCK_SETTING
from cityledger.operators.ordering import FILL_SLICE_SETTING
from tests.comparing import Oracle

# Force the large-data code paths: disable broadcasts and partition coalescing, and split groups into many slices.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    KEY_SAMPLE_SETTING: "1.0",
    FILL_SLICE_SETTING: "3",
    BLOCK_SETTING: "40",
    TASK_LINKS_SETTING: "200",
    RANGE_BYTES_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 5


def local_session(base_dir: Path) -> SparkSession:
    """Create a local session in a daylight-saving time zone; results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def parametrize_job_runs(job_name: str, *datasets: str):
    """Parametrize a test so the ``run`` fixture provides the job's run on each named dataset."""
    return pytest.mark.parametrize(
        ("job", "data"),
        [(job_name, dataset) for dataset in datasets or ("sample", "awkward")],
    )


@dataclass(frozen=True)
class JobRun:
    """The result, output directory and input tables of a job run."""

    result: pa.Table
    out_dir: Path
    tables: Oracle


class JobRunner(ThreadPoolExecutor):
    """Run jobs concurrently, since query planning dominates run time on small tables."""

    def __init__(
        self, sessions: Mapping[str, SparkSession], tables: Mapping[str, Oracle]
    ):
        super().__init__(_MAX_CONCURRENT_JOBS)
        self._sessions = sessions
        self._tables = tables
        self._jobs = get_all_jobs()
        self._runs: dict[tuple[str, str], Future] = {}

    def _run(self, job_name: str, dataset: str) -> JobRun:
        spark = self._sessions[dataset]
        tables = self._tables[dataset]
        job_fn = self._jobs[job_name]
        out_dir = storage.absolute_path(spark, storage.scratch_path(spark))
        output_kwargs = (
            {"out_dir": out_dir}
            if "out_dir" in inspect.signature(job_fn).parameters
            else {}
        )
        return JobRun(
            job_fn(spark, tables.folder, **output_kwargs).toArrow(),
            Path(out_dir),
            tables,
        )

    def start(self, job_name: str, dataset: str) -> None:
        if (job_name, dataset) not in self._runs:
            self._runs[job_name, dataset] = self.submit(self._run, job_name, dataset)

    def finished(self, job_name: str, dataset: str) -> JobRun:
        return self._runs[job_name, dataset].result()

    def __exit__(self, *exc_info) -> None:
        self.shutdown(cancel_futures=True)
