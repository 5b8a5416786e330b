"""Test that jobs match their DuckDB reference SQL, where available, and that all jobs handle empty tables."""

import duckdb
import pytest

from cityledger import expected
from cityledger.jobs import get_all_jobs
from cityledger.plans.deliveries import complaints_csv_ingest, crime_exports_by_header
from tests.comparing import assert_same_table

JOBS_WITH_REFERENCE_SQL = sorted(expected.load_job_statements())
CSV_JOBS = ("complaints_csv_ingest", "crime_exports_by_header")


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_csv_ingest_matches_reference_sql(request, spark, data, tmp_path):
    tables = request.getfixturevalue(data)
    duckdb.read_parquet(f"{tables.folder}/complaints.parquet").write_csv(
        f"{tmp_path}/complaints.csv", header=True
    )
    assert_same_table(
        complaints_csv_ingest(spark, tmp_path),
        tables.result_of("complaints_csv_ingest"),
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_exports_with_schema_drift_match_reference_sql(request, spark, data, tmp_path):
    tables = request.getfixturevalue(data)
    crimes = duckdb.read_parquet(f"{tables.folder}/chicago_crimes.parquet")
    reversed_columns = ", ".join(
        f'{name} AS " {name.upper()} "' for name in reversed(crimes.columns)
    )
    exports = {
        "early": crimes.filter("crime_year < 2021").select(
            "* EXCLUDE (ward, community_area)"
        ),
        "turned [1]": crimes.filter("crime_year IN (2021, 2022)").select(
            reversed_columns
        ),
        "noted": crimes.filter("coalesce(crime_year > 2022, true)").select(
            "'a, \"b\"' AS export_note, *"
        ),
    }
    (export_dir := tmp_path / "chicago_crimes.csv").mkdir()
    for name, relation in exports.items():
        relation.write_csv(f"{export_dir}/{name}.csv", header=True)
    result_df = crime_exports_by_header(spark, tmp_path, f"{tmp_path}/out")
    assert_same_table(result_df, tables.result_of("crime_exports_by_header"))
    assert {
        name: drift
        for name, *drift in spark.read.parquet(
            f"{tmp_path}/out/exported_crime_files"
        ).collect()
    } == {
        "early.csv": [[], ["ward", "community_area"]],
        "turned [1].csv": [[], []],
        "noted.csv": [["export_note"], []],
    }


@pytest.mark.parametrize(
    "job", sorted(set(get_all_jobs()) - set(JOBS_WITH_REFERENCE_SQL))
)
@pytest.mark.parametrize("data", ["empty"])
def test_empty_input_returns_no_rows(run, job):
    num_columns = len(run.tables.query("FROM complaints").columns)
    assert run.result.num_rows == (
        num_columns if job == "approx_cardinality_profile" else 0
    )
