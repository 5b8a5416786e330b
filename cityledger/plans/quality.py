"""Data quality profiles and audits for checking the incident tables before use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityledger.functions import dates
from cityledger.functions.sql import aggregate, with_columns
from cityledger.jobs import job
from cityledger.operators import profile
from cityledger.operators.columns import union_by_name
from cityledger.operators.lookup import Lookup
from cityledger.plans import districts
from cityledger.sources.datasets import DataDir, load

INCIDENT_TABLES = ("complaints", "arrests", "chicago_crimes")


@job
def missing_value_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the incident table columns that contain null, NaN or blank values, with their counts."""
    profiles = (
        profile.count_missing_values(load(spark, data_dir, table)).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table in INCIDENT_TABLES
    )
    return union_by_name(*profiles).filter("missing_count > 0")


@job
def cardinality_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the exact distinct count of each column in the Chicago crimes table."""
    return profile.compute_cardinalities(load(spark, data_dir, "chicago_crimes"))


@job
def approx_cardinality_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the distinct count of each complaint column in a single pass, without shuffling the values."""
    return profile.estimate_cardinalities(load(spark, data_dir, "complaints"))


@job
def describe_numeric_columns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric Chicago crimes column."""
    return profile.describe_numbers(load(spark, data_dir, "chicago_crimes"))


@job
def describe_text_columns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute count, distinct count and mode for each string and boolean Chicago crimes column."""
    return profile.describe_texts(load(spark, data_dir, "chicago_crimes"))


@job
def repeated_complaint_numbers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List duplicate complaint numbers, distinguishing exact duplicates from conflicting records.

    ``version_count`` is the number of distinct rows. Only rows with duplicate keys are compared across all columns.
    """
    complaints = load(spark, data_dir, "complaints")
    duplicate_keys = Lookup(
        aggregate(complaints, ["cmplnt_num"], rows="count(*)")
        .filter("rows > 1")
        .drop("rows")
    )
    versions = aggregate(
        duplicate_keys.join(complaints, ["cmplnt_num"], "semi"),
        complaints.columns,
        copies="count(*)",
    )
    return aggregate(
        versions, ["cmplnt_num"], row_count="sum(copies)", version_count="count(*)"
    )


@job
def complaint_report_delays(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize complaint reporting delays in days per district, to show when monthly counts stabilize.

    Complaints with a missing date or a negative delay are excluded. Each quantile is the shortest delay within which
    that share of the complaints was reported (nearest-rank method).
    """
    delay = f"date_diff({dates.parse_us_date('rpt_dt')}, {dates.parse_us_date('cmplnt_fr_dt')})"
    histogram = aggregate(
        districts.placed_complaints(spark, data_dir),
        ["district", f"{delay} AS days"],
        n="count(*)",
    )
    cumulative_counts = with_columns(
        histogram.filter("days >= 0"),
        so_far="sum(n) OVER (PARTITION BY district ORDER BY days)",
        total="sum(n) OVER (PARTITION BY district)",
    )
    return aggregate(
        cumulative_counts,
        ["district"],
        complaint_count="sum(n)",
        mean_days="sum(n * days) / sum(n)",
        **{
            f"q{pct}_days": f"min(days) FILTER (WHERE 100 * so_far >= {pct} * total)"
            for pct in (50, 90, 99)
        },
        longest_days="max(days)",
    )
