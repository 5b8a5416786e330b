"""Stateful jobs produce the same result as a single full run, regardless of input batching or restarts."""

import json
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from cityledger import storage
from cityledger.jobs import get_all_jobs
from cityledger.plans import deliveries
from cityledger.sources.arrivals import FILES_PER_MERGE_SETTING
from tests.building import numbered_lines, write_rows
from tests.comparing import assert_same_rows, assert_same_table
from tests.sessions import session_with_settings

INPUT_TABLE_BY_JOB = {
    "chicago_crimes_upsert": "chicago_crimes",
    "district_month_counts_incremental": "complaints",
    "stream_arrests_once": "arrests",
    "stream_district_month_counts": "complaints",
    "stream_hourly_currency_totals": "pattern_lines",
    "stream_pattern_transactions": "pattern_lines",
    "stream_revised_arrest_rates": "chicago_crimes",
    "stream_sender_bursts": "pattern_lines",
}


def delete_last_commit(out_dir: Path) -> None:
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    for commits_dir in out_dir.glob("*/checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_three_batches(spark, tables, job: str, folder: Path):
    dataset = INPUT_TABLE_BY_JOB[job]
    rows = pq.read_table(f"{tables.folder}/{dataset}.parquet").to_pylist()
    if job != "stream_pattern_transactions":
        random.Random(11).shuffle(rows)
    batch_size = len(rows) // 3 + 1
    for batch in range(3):
        write_rows(
            folder / f"feed/{dataset}.parquet/{batch}.parquet",
            dataset,
            rows[batch * batch_size :][:batch_size],
        )
        result_df = get_all_jobs()[job](
            spark, [f"{folder}/feed", tables.folder], f"{folder}/out"
        )
        if batch == 1:
            delete_last_commit(folder / "out")
    return result_df.toArrow()


@pytest.fixture(scope="module")
def fed(spark, awkward, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(
                run_in_three_batches, spark, awkward, job, tmp_path_factory.mktemp(job)
            )
            for job in INPUT_TABLE_BY_JOB
        }


@pytest.mark.parametrize("job", INPUT_TABLE_BY_JOB)
def test_batched_run_with_restarts_and_replay_matches_full_run(fed, awkward, job):
    assert_same_table(fed[job].result(), awkward.result_of(job))


def test_input_files_are_tracked_individually_and_merged_in_one_commit(
    spark, awkward, tmp_path
):
    def run_job():
        return deliveries.district_month_counts_incremental(
            spark, [tmp_path, awkward.folder], f"{tmp_path}/out"
        )

    rows = pq.read_table(f"{awkward.folder}/complaints.parquet").to_pylist()
    year_dir = tmp_path / "complaints.parquet/2024"
    for file_index in range(200):
        write_rows(
            year_dir / f"{file_index}.parquet", "complaints", rows[file_index::201]
        )
    run_job()
    assert len(list(tmp_path.glob("out/*/versions/*.json"))) == 1
    for _ in range(2):
        write_rows(year_dir / "late.parquet", "complaints", rows[200::201])
        assert_same_table(
            run_job(), awkward.result_of("district_month_counts_incremental")
        )
    (year_dir / "late.parquet").rename(year_dir / "late again.parquet")
    assert_same_table(run_job(), awkward.result_of("district_month_counts_incremental"))
    report = json.loads(
        (tmp_path / "out/district_month_counts.report.json").read_text()
    )
    assert report["merged_files"] == 0 and len(report["superseded_folders"]) == 1

    write_rows(year_dir / "0.parquet", "complaints", rows)
    with pytest.raises(
        ValueError, match="changed since they were counted: 2024/0.parquet"
    ):
        run_job()


@pytest.mark.parametrize("form", ["csv", "parquet"])
def test_input_files_are_deduplicated_by_content(spark, awkward, tmp_path, form):
    """Each batch replaces the previous one in the landing directory, and all files have the same size."""
    spark = session_with_settings(spark, {FILES_PER_MERGE_SETTING: "3"})
    coords = awkward.rows(
        "SELECT longitude, latitude FROM placed_complaints GROUP BY ALL HAVING count(*) = 1"
    )[0]
    complaint = duckdb.sql(
        f"FROM '{awkward.folder}/complaints.parquet' WHERE (longitude, latitude) = {coords} LIMIT 1"
    )

    def ingest_batch(
        run_id: int, month_by_file: dict[str, int], **options
    ) -> dict[int, int]:
        (landing_dir := tmp_path / f"{run_id}/complaints.{form}").mkdir(parents=True)
        for name, month in month_by_file.items():
            record = complaint.select(f"* REPLACE ('0{month}/01/2024' AS cmplnt_fr_dt)")
            (record.write_csv if form == "csv" else record.write_parquet)(
                f"{landing_dir}/{name}.{form}"
            )
        input_dirs = [landing_dir.parent, awkward.folder]
        counts_df = deliveries.district_month_counts_incremental(
            spark, input_dirs, f"{tmp_path}/out", **options
        )
        return dict(counts_df.select("crime_month", "total_crimes_dist").collect())

    assert ingest_batch(
        1, {"jan": 1, "jan (copy)": 1, "_late": 2, "part-0": 3, "part-1": 3}
    ) == {1: 1, 2: 1, 3: 2}
    assert ingest_batch(2, {"april": 4, "renamed": 1, "part-1": 3}) == {
        1: 1,
        2: 1,
        3: 2,
        4: 1,
    }
    assert ingest_batch(3, {"april": 5}, names_are_reused=True) == {
        1: 1,
        2: 1,
        3: 2,
        4: 1,
        5: 1,
    }


def count_stored_rows(folder: Path) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in folder.glob("**/data/*/part-*")
    )


def test_small_upsert_writes_only_changed_rows(spark, tmp_path):
    def upsert_batch(name: str, ids: range, year: int):
        rows = [{"id": key, "updated_on": f"1/1/{year}"} for key in ids]
        write_rows(
            tmp_path / f"chicago_crimes.parquet/{name}.parquet", "chicago_crimes", rows
        )
        return deliveries.chicago_crimes_upsert(
            spark, tmp_path, f"{tmp_path}/out"
        ).selectExpr("id", "year(updated_ts)")

    upsert_batch("all", range(5000), 2020)
    current_df = upsert_batch("revised", range(0, 5000, 500), 2021)
    assert count_stored_rows(tmp_path / "out") == 5010
    assert_same_rows(
        current_df, [(key, 2020 if key % 500 else 2021) for key in range(5000)]
    )


def test_late_event_completes_burst_without_rewriting_other_sessions(spark, tmp_path):
    def ingest_batch(name: str, events: list[tuple[int, str]]):
        lines = numbered_lines(
            name, [f"2024/{event_time},1,{account}" for account, event_time in events]
        )
        write_rows(
            tmp_path / f"pattern_lines.parquet/{name}.parquet", "pattern_lines", lines
        )
        return get_all_jobs()["stream_sender_bursts"](
            spark, tmp_path, f"{tmp_path}/out"
        )

    ingest_batch(
        "first",
        [
            (0, "01/01 09:00"),
            (0, "01/01 11:00"),
            *((account, "03/01 12:00") for account in range(1, 999)),
        ],
    )
    bursts_df = ingest_batch("late", [(0, "01/01 10:00")]).selectExpr(
        "from_account", "hour(last_ts)", "transfer_count"
    )
    assert_same_rows(bursts_df, [("0", 11, 3)])
    assert count_stored_rows(tmp_path / "out") == 1001


def test_deduplication_stores_one_rocksdb_entry_per_arrest_key(
    spark, awkward, tmp_path
):
    get_all_jobs()["stream_arrests_once"](spark, awkward.folder, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "arrests_once/checkpoint/offsets/0").read_text()
    )
    assert [path.name for path in tmp_path.glob("arrests_once/checkpoint/state/*")] == [
        "0"
    ]
    state_df = spark.read.load(f"{tmp_path}/arrests_once/checkpoint", "statestore")
    assert [(state_df.count(),)] == awkward.rows(
        "SELECT count(DISTINCT arrest_key) FROM arrests"
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.parametrize(
    ("job", "failing_commit"),
    [("district_month_counts_incremental", 1), ("stream_revised_arrest_rates", 2)],
)
def test_job_recovers_from_mid_batch_failure(
    spark, awkward, tmp_path, monkeypatch, job, failing_commit
):
    original_publish = storage.publish_json
    commit_attempts = []

    def flaky_publish(*args):
        commit_attempts.append(args)
        if len(commit_attempts) == failing_commit:
            raise OSError("a made-up outage")
        original_publish(*args)

    monkeypatch.setattr(storage, "publish_json", flaky_publish)
    with pytest.raises(Exception, match="made-up outage"):
        get_all_jobs()[job](spark, awkward.folder, str(tmp_path))
    assert_same_table(
        get_all_jobs()[job](spark, awkward.folder, str(tmp_path)),
        awkward.result_of(job),
    )


def test_full_refresh_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        result_df = get_all_jobs()["pattern_transactions_refresh"](
            spark, awkward.folder, str(tmp_path)
        )
    assert_same_table(result_df, awkward.result_of("pattern_transactions_refresh"))
