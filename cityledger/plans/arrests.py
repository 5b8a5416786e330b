"""The arrest feature table, its rollup, and reports on New York's arrests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.functions import dates
from cityledger.functions.sql import aggregate, literal, struct
from cityledger.jobs import job
from cityledger.operators import shares
from cityledger.operators.lookup import Lookup
from cityledger.operators.ordering import get_top_rows, with_row_number
from cityledger.operators.palette import PROFILE_COLUMNS
from cityledger.plans import categories, districts
from cityledger.plans.districts import ARREST_MONTH, COMPLAINT_MONTH
from cityledger.plans.feature_table import (
    TOP_COUNT,
    FeatureTable,
    by_rank,
    ranked_names,
)
from cityledger.plans.imagery import pixel_colours
from cityledger.plans.placement import store_placed
from cityledger.sources.catalog import Database
from cityledger.sources.datasets import DataDir, load, locate
from cityledger.threads import run_concurrently

PREVIEW_ROWS = 5
# Raw code and coordinate columns, excluded from the feature table.
RAW_COLUMNS = (
    "ky_cd",
    "law_code",
    "arrest_precinct",
    "jurisdiction_code",
    "x_coord_cd",
    "y_coord_cd",
    "lon_lat",
)

_DEMOGRAPHIC_SHARES = {
    **shares.value_shares("perp_sex", categories.ARREST_SEXES, rows="arrests"),
    **shares.value_shares(
        "age_group", categories.AGE_GROUPS, categories.AGE_WIDTHS, rows="arrests"
    ),
}


def _load_dated_arrests(
    spark: SparkSession, data_dir: DataDir, keep_undated: bool = True
) -> DataFrame:
    return districts.with_arrest_date(
        districts.placed_arrests(spark, data_dir), keep_undated
    )


def _get_source_paths(spark: SparkSession, data_dir: DataDir) -> list[str]:
    return [
        locate(spark, data_dir, name)
        for name in ("arrests", "nyc_districts", "district_pixels")
    ]


def _build_features(
    spark: SparkSession, data_dir: DataDir, folder: str
) -> FeatureTable:
    """Store the arrests joined to districts, and build features for those in districts with pixel data.

    Sex and age shares are per district, counts per district, year and month, and offence shares per district and
    calendar month across all years.
    """
    district_arrests, colours = run_concurrently(
        spark,
        lambda: store_placed(
            _load_dated_arrests(spark, data_dir), folder, "dated_arrests"
        ),
        lambda: pixel_colours(spark, data_dir),
    )
    arrests = colours.join(district_arrests, ["district"])
    group_keys = [*ARREST_MONTH, "ofns_desc", "perp_sex", "age_group"]
    counts = storage.materialize(aggregate(arrests, group_keys, arrests="count(*)"))
    top_offences = by_rank(
        "pct_top", shares.most_frequent(counts, "ofns_desc", TOP_COUNT, rows="arrests")
    )

    seasonal_keys = ["district", "arrest_month"]
    offence_shares = shares.value_shares("ofns_desc", top_offences, rows="arrests")
    demographics = aggregate(
        counts,
        ["district"],
        **_DEMOGRAPHIC_SHARES,
        num_age_groups_present="int(count(DISTINCT age_group))",
    )
    monthly_counts = aggregate(
        counts, ARREST_MONTH, total_quantity_crime_in_dist="sum(arrests)"
    )
    seasonal_shares = aggregate(
        counts, seasonal_keys, arrests="sum(arrests)", **offence_shares
    )
    by_district, by_month = run_concurrently(
        spark,
        lambda: Lookup(demographics),
        lambda: Lookup(
            monthly_counts.join(seasonal_shares.drop("arrests"), seasonal_keys)
        ),
    )
    features = by_month.join(
        by_district.join(arrests.drop(*RAW_COLUMNS), ["district"]), ARREST_MONTH, "left"
    )
    return FeatureTable(features, top_offences)


def _load_stored_features(
    spark: SparkSession, data_dir: DataDir, folder: str
) -> FeatureTable | None:
    return FeatureTable.stored(
        spark, folder, "arrest_features", _get_source_paths(spark, data_dir)
    )


def _store_features(
    spark: SparkSession, data_dir: DataDir, folder: str
) -> FeatureTable:
    return _build_features(spark, data_dir, folder).store(
        folder, "arrest_features", _get_source_paths(spark, data_dir)
    )


def get_or_build_features(
    spark: SparkSession, data_dir: DataDir, folder: str
) -> FeatureTable:
    """Return the arrest feature table stored in ``folder`` if it is up to date; otherwise build a new one."""
    return _load_stored_features(spark, data_dir, folder) or _build_features(
        spark, data_dir, folder
    )


@job
def arrest_features(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Store every arrest with its district's colours, sex and age shares, monthly count and offence shares."""
    return _store_features(
        spark, data_dir, storage.output_folder(spark, out_dir)
    ).select(
        "arrest_key",
        *ARREST_MONTH,
        "arrest_day",
        *PROFILE_COLUMNS,
        *_DEMOGRAPHIC_SHARES,
        "num_age_groups_present",
        "total_quantity_crime_in_dist",
        *ranked_names("pct_top"),
    )


@job
def arrest_feature_rollup(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Average the stored arrest features by district and calendar month across all years."""
    folder = storage.output_folder(spark, out_dir)
    channel_columns = [name for name in PROFILE_COLUMNS if name != "brightness_avg"]
    other_columns = ["arrest_day", *_DEMOGRAPHIC_SHARES, *ranked_names("pct_top")]
    features = _load_stored_features(spark, data_dir, folder) or _store_features(
        spark, data_dir, folder
    )
    rollup = aggregate(
        features.select("district", "arrest_month", *PROFILE_COLUMNS, *other_columns),
        ["district", "arrest_month"],
        total_quantity_crime_in_dist="count(*)",
        **{f"avg_{name}": f"avg({name})" for name in channel_columns},
        avg_brightness="avg(brightness_avg)",
        **{f"avg_{name}": f"avg({name})" for name in other_columns},
    )
    return storage.store(rollup, f"{folder}/arrest_feature_rollup").frame


@job
def top_offence_shares(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each district's monthly shares of the city's 15 most frequent arrest offences, one row per offence."""
    arrests = _load_dated_arrests(spark, data_dir)
    counts = storage.materialize(
        aggregate(arrests, [*ARREST_MONTH, "ofns_desc"], arrests="count(*)")
    )
    offence_structs = [
        struct(
            offence_rank=str(rank),
            ofns_desc=literal(offence),
            offence_share=shares.share(
                f"ofns_desc = {literal(offence)}", rows="arrests"
            ),
        )
        for rank, offence in enumerate(
            shares.most_frequent(counts, "ofns_desc", TOP_COUNT, rows="arrests"),
            start=1,
        )
    ]
    element_type = "STRUCT<offence_rank INT, ofns_desc STRING, offence_share DOUBLE>"
    offences = f"CAST(array({', '.join(offence_structs)}) AS ARRAY<{element_type}>)"
    monthly_shares = aggregate(
        counts.filter("arrest_year IS NOT NULL"), ARREST_MONTH, offences=offences
    )
    return monthly_shares.selectExpr(*ARREST_MONTH, "inline(offences)")


@job
def offence_counts_with_total(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count arrests by district, month and offence, and add the district's monthly total to each row."""
    arrests = _load_dated_arrests(spark, data_dir, keep_undated=False)
    counts = aggregate(arrests, [*ARREST_MONTH, "ofns_desc"], crime_count="count(*)")
    return counts.selectExpr(
        "*",
        f"sum(crime_count) OVER (PARTITION BY {', '.join(ARREST_MONTH)}) AS total_crimes",
    )


@job
def dominant_age_group(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the most frequent age group among each district's arrests, breaking ties lexicographically, nulls last."""
    counts = aggregate(
        districts.placed_arrests(spark, data_dir),
        ["district", "age_group"],
        arrests="count(*)",
    )
    return aggregate(
        counts,
        ["district"],
        dominant_age_group_in_district="min(struct(-arrests, age_group IS NULL, age_group)).age_group",
        arrest_count="max(arrests)",
        num_age_groups_present="int(count(age_group))",
    )


@job
def arrest_distinct_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count distinct districts, months, years, dates and offences of arrests joined to districts, as a sanity check."""
    distinct_columns = {
        "districts": "district",
        "district_months": "district, arrest_month",
        "arrest_years": "arrest_year",
        "date_texts": "arrest_date",
        "offences": "ofns_desc",
    }
    # A struct is never null, so wrapping the columns makes null count as a distinct value.
    agg_exprs = {
        name: f"count(DISTINCT struct({columns}))"
        for name, columns in distinct_columns.items()
    }
    return aggregate(_load_dated_arrests(spark, data_dir), [], **agg_exprs)


@job
def distinct_arrest_dates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Number the distinct arrest dates chronologically, unparseable values last, to reveal gaps and invalid dates."""
    raw_dates = load(spark, data_dir, "arrests").select("arrest_date").distinct()
    parsed_dates = raw_dates.selectExpr(
        "*", f"{dates.parse_us_date('arrest_date')} AS arrest_day"
    )
    sort_keys = [
        "arrest_day IS NULL",
        "arrest_day",
        "arrest_date IS NULL",
        "arrest_date",
    ]
    numbered, _ = with_row_number(parsed_dates, "sort_position", sort_keys)
    return numbered.selectExpr(
        "sort_position", "arrest_date", "arrest_day", "year(arrest_day) AS arrest_year"
    )


@job
def arrests_per_complaint(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the ratio of arrests to complaints for each district and month."""
    complaints = districts.with_complaint_date(
        districts.placed_complaints(spark, data_dir), keep_undated=False
    )
    arrests = _load_dated_arrests(spark, data_dir, keep_undated=False)
    combined = complaints.selectExpr(*COMPLAINT_MONTH, "false AS is_arrest")
    combined = combined.union(arrests.selectExpr(*ARREST_MONTH, "true AS is_arrest"))
    counts = aggregate(
        combined,
        COMPLAINT_MONTH,
        complaint_count="count_if(NOT is_arrest)",
        arrest_count="count_if(is_arrest)",
    )
    return counts.selectExpr(
        "*", "try_divide(arrest_count, complaint_count) AS arrests_per_complaint"
    )


@job
def stored_table_preview(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Load the arrests into a catalog table and query it by name for the latest five, as a catalog smoke test."""
    database = Database(spark, f"{storage.output_folder(spark, out_dir)}/database")
    database.replace("arrests", load(spark, data_dir, "arrests"))
    date_expr = dates.parse_us_date("arrest_date")
    arrests = spark.sql(
        f"SELECT arrest_key, {date_expr} AS arrest_day, ofns_desc FROM {database.qualified('arrests')}"
    )
    return get_top_rows(
        arrests,
        PREVIEW_ROWS,
        "preview_position",
        ["arrest_day DESC NULLS LAST", "arrest_key"],
    )
