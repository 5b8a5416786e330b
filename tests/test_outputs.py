"""Tests for the tables, exports and reports that jobs write, and for the CLI."""

import csv
import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from cityledger import cli
from cityledger.jobs import get_all_jobs
from cityledger.plans import buildings, cities
from tests.comparing import assert_same_table
from tests.sessions import parametrize_job_runs


def read_csv_rows(directory) -> list[dict]:
    rows = []
    for path in sorted(directory.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@parametrize_job_runs("complaints_by_district", "awkward")
def test_complaints_by_district_writes_all_columns_and_reports_counts(run):
    output_table = pq.read_table(run.out_dir / "placed_complaints")
    assert output_table.column_names == [
        *run.tables.query("FROM complaints").column_names,
        "district",
        "point",
    ]
    metrics = json.loads((run.out_dir / "placed_complaints.report.json").read_text())
    assert metrics == {
        "rows": len(run.result),
        "districts": len(run.result["district"].unique()),
    }


@parametrize_job_runs("prepare_building_exports", "sample")
def test_building_export_partitions_are_contiguous_and_sorted(run):
    partitions = [
        read_csv_rows(run.out_dir / f"building_parts.csv/export_part={part}")
        for part in range(1, 6)
    ]
    exported_rows = [
        (row["element_type"], int(row["feature_id"]), part)
        for part, rows in enumerate(partitions, 1)
        for row in rows
    ]
    result_rows = run.result.select(
        ["element_type", "feature_id", "export_part"]
    ).to_pylist()
    assert exported_rows == sorted(tuple(row.values()) for row in result_rows)
    tag_keys = {
        tag["k"]
        for row in read_csv_rows(run.out_dir / "buildings.csv")
        for tag in json.loads(row["tag_list"])
    }
    assert "height" in tag_keys and not tag_keys & {"ref", "REF", "ref:lpc"}


@parametrize_job_runs("pattern_line_audit", "awkward")
def test_invalid_lines_are_quarantined_with_raw_text(run):
    quarantine = pq.read_table(run.out_dir / "quarantined_lines")
    invalid_groups = [
        row
        for row in run.result.to_pylist()
        if row["verdict"] not in ("valid", "marker", "blank")
    ]
    assert quarantine.column_names == ["file_name", "line_no", "line_text", "verdict"]
    assert len(quarantine) == sum(row["line_count"] for row in invalid_groups)


@parametrize_job_runs("clean_incidents", "awkward")
def test_clean_export_keeps_all_rows_and_drops_superseded_columns(run):
    rows = read_csv_rows(run.out_dir / "clean_incidents.csv")
    assert (
        len(rows) == len(run.result)
        and "crime_code" in rows[0]
        and "iucr" not in rows[0]
    )


@parametrize_job_runs("building_features", "awkward")
def test_building_features_start_with_identifier_columns(run):
    columns = pq.read_table(run.out_dir / "building_features").column_names
    assert (
        columns[:5] == ["arrest_key", "district", "arrest_date", "pd_cd", "pd_desc"]
        and columns[-1] == "q75_height_roof"
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [("arrests_in_buildings", "amenity"), ("pattern_transactions_refresh", "flag")],
)
@pytest.mark.parametrize("data", ["awkward"])
def test_null_report_matches_loaded_data(run, column):
    metrics = json.loads(next(run.out_dir.glob("*.report.json")).read_text())
    assert metrics["row_count"] == len(run.result) and metrics["total_nulls"] == sum(
        metrics["null_counts"].values()
    )
    assert metrics["null_counts"][column] == run.result[column].null_count


def test_analysis_reads_only_persisted_table_even_without_catalog_entry(
    spark, awkward, tmp_path
):
    out_dir = str(tmp_path)
    missing_dir = f"{tmp_path}/no data"
    for city in reversed(cities.CITIES):
        cities.stored_incident_analysis(spark, awkward.folder, out_dir, cities=[city])
    spark.sql(
        f"DROP TABLE {cities.Database(spark, f'{out_dir}/database').qualified(cities.INCIDENTS_TABLE)}"
    )
    analysis_df = cities.stored_incident_analysis(
        spark, missing_dir, out_dir, cities=[]
    )
    assert_same_table(analysis_df, awkward.result_of("stored_incident_analysis"))
    expected_incidents = awkward.result_of("clean_incidents")
    assert_same_table(
        cities.clean_incidents(spark, missing_dir, out_dir, cities.INCIDENTS_TABLE),
        expected_incidents,
    )
    cities.stored_incident_analysis(
        spark, awkward.folder, out_dir, cities=cities.CITIES[:1]
    )
    assert_same_table(
        cities.clean_incidents(spark, awkward.folder, out_dir), expected_incidents
    )


def test_cli_runs_job(spark, awkward, tmp_path):
    cli.main(
        [
            "arrests_by_district",
            "--data",
            awkward.folder,
            "--out",
            f"{tmp_path}/out",
            "--result",
            f"{tmp_path}/r",
        ]
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/r"), awkward.result_of("arrests_by_district")
    )
    assert (tmp_path / "out/placed_arrests/_SUCCESS").exists()


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
