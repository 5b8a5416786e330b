"""Ingestion jobs that validate CSV exports and incrementally merge source files into stored tables.

Incremental jobs treat each dataset as a landing directory tree and merge only the new files on each run.
An interrupted run can safely be restarted with the same ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.functions import dates, geometry
from cityledger.functions.sql import aggregate, with_columns
from cityledger.jobs import job
from cityledger.plans import districts
from cityledger.plans.districts import COMPLAINT_MONTH, MISTYPED_YEAR
from cityledger.sources.arrivals import PendingFiles
from cityledger.sources.catalog import Database, with_file_positions
from cityledger.sources.csv import (
    UNPARSED_COLUMN,
    find_layouts,
    header_differences,
    read_by_header,
    read_csv,
)
from cityledger.sources.datasets import DataDir, load, locate
from cityledger.sources.manifest import Manifest
from cityledger.sources.merged import MergedTable
from cityledger.sources.schemas import SCHEMAS

# Minimum number of range partitions (by complaint number) for the history table, even when it is small.
HISTORY_FILES = 8


def with_update_time(crimes: DataFrame) -> DataFrame:
    return with_columns(crimes, updated_ts=dates.parse_mixed_timestamp("updated_on"))


def latest_versions(crimes: DataFrame) -> DataFrame:
    """Return the latest record per ``id``, ordered by ``updated_ts`` then ``updated_on``; nulls sort lowest in both."""
    value_columns = ", ".join(name for name in crimes.columns if name != "id")
    latest_df = aggregate(
        crimes,
        ["id"],
        latest=f"max_by(struct({value_columns}), struct(updated_ts, updated_on))",
    )
    return latest_df.select("id", "latest.*")


def current_crimes_table(spark: SparkSession, path: str, schema: str) -> MergedTable:
    """Return the table that stores each crime's latest version, with the ``schema`` columns plus ``updated_ts``."""
    return MergedTable(
        spark,
        path,
        f"{schema}, updated_ts TIMESTAMP_NTZ",
        latest_versions,
        layered=True,
    )


def _report_merge(
    spark: SparkSession, output_dir: str, name: str, table: MergedTable, file_count: int
) -> None:
    storage.report(
        spark,
        output_dir,
        name,
        {"merged_files": file_count, "superseded_folders": table.superseded_folders()},
    )


def with_status(complaints: DataFrame) -> DataFrame:
    """Add ``began_on`` and a ``status`` column containing the first failed validation check, or ``ok``."""
    malformed_expr = (
        f"{UNPARSED_COLUMN} IS NOT NULL"
        if UNPARSED_COLUMN in complaints.columns
        else "false"
    )
    status_expr = f"""
        CASE WHEN {malformed_expr} THEN 'malformed'
             WHEN NOT {geometry.has_finite_coordinates()} THEN 'no_location'
             WHEN began_on IS NULL THEN 'bad_date'
             WHEN year(began_on) = {MISTYPED_YEAR} THEN 'mistyped_year'
             ELSE 'ok' END"""
    return with_columns(
        with_columns(complaints, began_on=dates.parse_us_date("cmplnt_fr_dt")),
        status=status_expr,
    )


@job
def complaints_csv_ingest(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Ingest the complaint CSV exports, storing valid rows and quarantining invalid rows with their status.

    The ``outcome=accepted`` and ``outcome=quarantined`` partitions are written in a single pass. The job fails if a
    header does not match the declared schema.
    """
    output_dir = storage.output_folder(spark, out_dir)
    path = locate(spark, data_dir, "complaints", [".csv"])
    raw_df = read_csv(spark, path, SCHEMAS["complaints"], keep_malformed=True)
    validated_df = with_columns(
        with_status(raw_df), outcome="if(status = 'ok', 'accepted', 'quarantined')"
    )
    table = storage.store(
        validated_df,
        f"{output_dir}/ingested_complaints",
        "outcome",
        rows="count(*)",
        quarantined="count_if(status != 'ok')",
    )
    storage.report(spark, output_dir, "ingested_complaints", table.figures)
    return table.frame.select(
        "cmplnt_num",
        "cmplnt_fr_dt",
        "began_on",
        "ky_cd",
        "ofns_desc",
        "prem_typ_desc",
        "latitude",
        "longitude",
        "status",
    )


@job
def crime_exports_by_header(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load Chicago's CSV exports into one typed table, handling schema drift in column order, spelling and count.

    Each file is parsed using its own header. The ``exported_crime_files`` table lists the ignored and missing columns
    for each file. Missing columns are filled with null.
    """
    output_dir = storage.output_folder(spark, out_dir)
    schema = SCHEMAS["chicago_crimes"]
    manifest = Manifest.of_tree(
        spark, locate(spark, data_dir, "chicago_crimes", [".csv"])
    )
    layouts = find_layouts(manifest)
    table = storage.store(
        read_by_header(spark, layouts, schema),
        f"{output_dir}/exported_crimes",
        rows="count(*)",
    )
    storage.store(
        header_differences(spark, layouts, schema), f"{output_dir}/exported_crime_files"
    )
    storage.report(
        spark,
        output_dir,
        "exported_crimes",
        {**table.figures, "files": manifest.files, "layouts": len(layouts)},
    )
    return table.frame


@job
def complaint_history_ordered_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``complaint_history`` table with the full export, globally sorted by complaint number.

    The export is read in parallel, even if it is a single CSV file with multiline values. A complaint number never
    spans output files, so a point lookup reads only one. Existing rows are preserved if the load fails. Returns the
    table with each row's storage position in ``file_no`` and ``file_row``.
    """
    database = Database(spark, f"{storage.output_folder(spark, out_dir)}/database")
    complaints = load(spark, data_dir, "complaints")
    history_df = database.replace(
        "complaint_history", complaints, whole_keys=True, fewest_files=HISTORY_FILES
    )
    return with_file_positions(history_df)


@job
def chicago_crimes_upsert(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert Chicago crime files into a table that holds the latest version of every record.

    An older version never overwrites a newer one, so out-of-order and duplicate files are safe to ingest.
    """
    output_dir = storage.output_folder(spark, out_dir)
    table = current_crimes_table(
        spark, f"{output_dir}/current_crimes", SCHEMAS["chicago_crimes"]
    )
    pending_files = PendingFiles(spark, data_dir, "chicago_crimes", table)
    pending_files.merge(with_update_time)
    _report_merge(spark, output_dir, "current_crimes", table, pending_files.new_files)
    return table.read().select(
        "id",
        "updated_on",
        "updated_ts",
        "date_text",
        "primary_type",
        "description",
        "arrest",
        "domestic",
        "latitude",
        "longitude",
    )


@job
def district_month_counts_incremental(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    names_are_reused: bool = False,
) -> DataFrame:
    """Incrementally update complaint counts by district and start month, with no cutoff for late-arriving data.

    Files are deduplicated by content, so renamed or redelivered files are counted only once. Processed files may be
    deleted. Counts cannot be retracted, so the job fails if a processed file name reappears with different content,
    unless ``names_are_reused`` indicates that each batch reuses the previous file name. ``late_crimes`` counts
    complaints reported after the month in which they began.
    """
    output_dir = storage.output_folder(spark, out_dir)
    sum_exprs = {name: f"sum({name})" for name in ("total_crimes_dist", "late_crimes")}
    table = MergedTable(
        spark,
        f"{output_dir}/district_month_counts",
        "district BIGINT, crime_year INT, crime_month INT, total_crimes_dist BIGINT, late_crimes BIGINT",
        lambda df: aggregate(df, COMPLAINT_MONTH, **sum_exprs),
    )

    def build_count_increments(complaints: DataFrame) -> DataFrame:
        assigned_df = districts.assign_complaint_districts(
            districts.get_nyc_index(spark, data_dir), complaints
        )
        dated_df = districts.with_complaint_date(assigned_df, keep_undated=False)
        late_expr = f"{dates.parse_us_date('rpt_dt')} > last_day(make_date(crime_year, crime_month, 1))"
        return dated_df.selectExpr(
            *COMPLAINT_MONTH,
            "1L AS total_crimes_dist",
            f"if({late_expr}, 1L, 0L) AS late_crimes",
        )

    pending_files = PendingFiles(spark, data_dir, "complaints", table)
    if pending_files.rewritten and not names_are_reused:
        raise ValueError(
            f"files have changed since they were counted: {pending_files.rewritten}"
        )
    pending_files.merge(build_count_increments)
    _report_merge(
        spark, output_dir, "district_month_counts", table, pending_files.new_files
    )
    return table.read()
