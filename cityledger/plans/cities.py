"""Jobs that union NYC arrests and Chicago crimes into one incident table, then clean and aggregate it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.functions import dates, numbers, text
from cityledger.functions.sql import (
    aggregate,
    with_column_no_inline,
    literal,
    unpivot_expressions,
    struct,
    with_columns,
)
from cityledger.jobs import job
from cityledger.operators.columns import (
    union_by_name,
    move_columns_first,
    normalize_column_names,
)
from cityledger.operators.ordering import get_top_rows
from cityledger.operators.profile import NullCountObserver, sample_stddev, value_counts
from cityledger.plans import districts
from cityledger.plans.placement import store_placed_crimes
from cityledger.sources.catalog import Database
from cityledger.sources.csv import write_csv
from cityledger.sources.datasets import DataDir, load
from cityledger.sources.schemas import SCHEMAS, empty_frame

INCIDENTS_TABLE = "incidents"
CITIES = ("NYC", "Chicago")
TOP_DISTRICTS = 45
TOP_TYPES = 25
TOP_RATES = 10

# Maps arrest column names to the merged incident schema.
ARREST_COLUMN_RENAMES = {
    "arrest_key": "id",
    "arrest_date": "date_text",
    "x_coord_cd": "x_coordinate",
    "y_coord_cd": "y_coordinate",
    "perp_race": "race",
    "age_group": "age",
    "perp_sex": "sex",
    "ofns_desc": "description",
}
LEADING_COLUMNS = (
    "id",
    "date_text",
    "district",
    "description",
    "race",
    "age",
    "sex",
    "x_coordinate",
    "y_coordinate",
    "latitude",
    "longitude",
)
# Columns dropped from the cleaned export.
SUPERSEDED_COLUMNS = (
    "iucr",
    "ky_cd",
    "dist_num",
    "dist_label",
    "ward",
    "pd_desc",
    "location_description",
    "case_number",
)


def _load_nyc_incidents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return normalize_column_names(
        districts.placed_arrests(spark, data_dir)
    ).withColumnsRenamed(ARREST_COLUMN_RENAMES)


def _union_cities(nyc_df: DataFrame, chicago_df: DataFrame) -> DataFrame:
    return move_columns_first(
        union_by_name(nyc_df, normalize_column_names(chicago_df)), LEADING_COLUMNS
    )


def load_merged_incidents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Union both cities' district-assigned rows in a common schema, without deduplication. IDs are city-specific."""
    return _union_cities(
        _load_nyc_incidents(spark, data_dir), districts.placed_crimes(spark, data_dir)
    )


def with_clean_columns(incidents: DataFrame) -> DataFrame:
    """Add ``city``, a unified ``crime_code``, ``incident_ts`` and its date parts.

    Stored tables may have numeric nulls filled with 0, so both 0 and null indicate a missing Chicago district or code.
    """
    return with_columns(
        with_incident_time(incidents),
        city="if(dist_num != 0, 'Chicago', 'NYC')",
        crime_code=f"coalesce({text.meaningful_code('iucr')}, string(nullif(ky_cd, 0)))",
    )


def with_incident_time(incidents: DataFrame) -> DataFrame:
    return with_columns(
        with_column_no_inline(
            incidents, "incident_ts", dates.parse_mixed_timestamp("date_text")
        ),
        incident_year="year(date(incident_ts))",
        month_name=dates.month_name("incident_ts"),
        incident_day="day(date(incident_ts))",
        weekday_num=dates.weekday_number("incident_ts"),
        weekday_name=dates.weekday_name("incident_ts"),
    )


def append_city(
    spark: SparkSession, data_dir: DataDir, database: Database, city: str
) -> None:
    """Append the district-assigned rows for one of ``CITIES`` to the ``incidents`` table, creating it if needed."""
    nyc_df = empty_frame(
        spark, f"{SCHEMAS['arrests']}, district BIGINT"
    ).withColumnsRenamed(ARREST_COLUMN_RENAMES)
    chicago_df = empty_frame(
        spark, f"{SCHEMAS['chicago_crimes']}, dist_num BIGINT, dist_label STRING"
    )
    if city == "NYC":
        nyc_df = _load_nyc_incidents(spark, data_dir)
    elif city == "Chicago":
        chicago_df = districts.placed_crimes(spark, data_dir)
    else:
        raise ValueError(f"{city} is none of {', '.join(CITIES)}")
    database.append(INCIDENTS_TABLE, _union_cities(nyc_df, chicago_df))


def export_clean_incidents(
    spark: SparkSession, table: str, output_dir: str
) -> DataFrame:
    """Read merged incidents from the given catalog table, clean them and export them as CSV."""
    cleaned_df = with_clean_columns(normalize_column_names(spark.table(table))).drop(
        *SUPERSEDED_COLUMNS
    )
    write_csv(cleaned_df, f"{output_dir}/clean_incidents.csv")
    return cleaned_df


def analyse_incidents(spark: SparkSession, table: str, output_dir: str) -> DataFrame:
    """Export cleaned rows and return the crime code distribution by district and year. Reads only ``table``."""
    group_keys = ["city", "district", "incident_year"]
    cleaned_df = export_clean_incidents(spark, table, output_dir)
    code_stats = aggregate(
        cleaned_df,
        [*group_keys, "crime_code"],
        incident_count="count(*)",
        arrest_mean="avg(int(arrest))",
    )
    share_expr = f"incident_count / sum(incident_count) OVER (PARTITION BY {', '.join(group_keys)}) AS code_share"
    return code_stats.selectExpr(
        *group_keys, "crime_code", "incident_count", share_expr, "arrest_mean"
    )


@job
def merge_cities(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Assign districts to both cities' incidents, align their schemas and append them to the ``incidents`` table."""
    output_dir = storage.output_folder(spark, out_dir)
    chicago_df = store_placed_crimes(spark, data_dir, output_dir).drop("point")
    return Database(spark, f"{output_dir}/database").append(
        INCIDENTS_TABLE, _union_cities(_load_nyc_incidents(spark, data_dir), chicago_df)
    )


@job
def merged_null_profile(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Append both cities to the ``combined`` table; return each column's source cities and null count for the batch."""
    nyc_df = _load_nyc_incidents(spark, data_dir)
    chicago_df = normalize_column_names(districts.placed_crimes(spark, data_dir))
    null_observer = NullCountObserver(_union_cities(nyc_df, chicago_df))
    Database(spark, f"{storage.output_folder(spark, out_dir)}/database").append(
        "combined", null_observer.frame
    )

    metrics = null_observer.figures()
    source_labels = {
        (True, True): "both",
        (True, False): "nyc",
        (False, True): "chicago",
    }
    column_structs = [
        struct(
            column_name=literal(name),
            present_in=literal(
                source_labels[name in nyc_df.columns, name in chicago_df.columns]
            ),
            null_count=f"{null_count}L",
        )
        for name, null_count in metrics["null_counts"].items()
    ]
    totals_sql = f"{metrics['row_count']}L AS row_count, {metrics['total_nulls']}L AS total_nulls"
    return spark.sql(f"SELECT inline(array({', '.join(column_structs)})), {totals_sql}")


@job
def clean_incidents(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None, table: str = ""
) -> DataFrame:
    """Add city, unified crime code, timestamp and date part columns to the merged incidents and export them as CSV.

    The merged data is rebuilt from source unless ``table`` names an existing table, such as ``incidents``.
    """
    output_dir = storage.output_folder(spark, out_dir)
    database = Database(spark, f"{output_dir}/database")
    if not table:
        database.replace(
            table := "incidents_to_clean", load_merged_incidents(spark, data_dir)
        )
    elif not database.has(table):
        raise FileNotFoundError(f"{database.name} has no table {table}")
    cleaned_df = export_clean_incidents(spark, database.qualified(table), output_dir)
    return cleaned_df.select(
        "id",
        "city",
        "district",
        "primary_type",
        "crime_code",
        "incident_ts",
        "incident_year",
        "month_name",
        "incident_day",
        "weekday_num",
        "weekday_name",
    )


@job
def stored_incident_analysis(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Append ``cities`` to the ``incidents`` table, then return the crime code distribution by district and year.

    The analysis reads the whole table, including rows from earlier runs, and does not modify it. If ``cities`` is
    empty, only the analysis runs. See ``append_city`` and ``analyse_incidents`` for the individual steps.
    """
    output_dir = storage.output_folder(spark, out_dir)
    database = Database(spark, f"{output_dir}/database")
    for city in cities:
        append_city(spark, data_dir, database, city)
    if not database.has(INCIDENTS_TABLE):
        raise FileNotFoundError(f"no incidents have been loaded into {database.name}")
    return analyse_incidents(spark, database.qualified(INCIDENTS_TABLE), output_dir)


@job
def incident_type_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the count, coordinate mean and stddev, and arrest and domestic rates per crime type and month."""
    return aggregate(
        with_incident_time(load_merged_incidents(spark, data_dir)),
        ["primary_type", "incident_year", "month_name"],
        all_crimes="count(*)",
        latitude_mean="avg(latitude)",
        longitude_mean="avg(longitude)",
        latitude_std=sample_stddev("latitude"),
        longitude_std=sample_stddev("longitude"),
        arrest_mean="avg(int(arrest))",
        domestic_mean="avg(int(domestic))",
        year_mean="avg(incident_year)",
    )


@job
def incident_value_counts(
    spark: SparkSession, data_dir: DataDir, drop_null: bool = False
) -> DataFrame:
    """Return value counts for city, year, weekday, race, sex, arrest flag, type and district across both cities.

    Null is counted as a value unless ``drop_null`` is set.
    """
    columns = {"city": "city", "year": "incident_year", "weekday": "weekday_name"}
    columns |= {
        name: name for name in ("race", "sex", "arrest", "primary_type", "district")
    }
    return value_counts(
        with_clean_columns(load_merged_incidents(spark, data_dir)),
        columns,
        "incident_count",
        drop_null,
    )


@job
def top_districts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top 45 district numbers by incident count across both cities, using Chicago's reported districts."""
    incidents = load_merged_incidents(spark, data_dir).filter("district IS NOT NULL")
    counts = aggregate(incidents, ["district"], incident_count="count(*)")
    return get_top_rows(
        counts, TOP_DISTRICTS, "district_rank", ["incident_count DESC", "district"]
    )


@job
def top_crime_types(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the 25 most frequent Chicago crime types, both overall and among crimes with an arrest."""
    crimes = load(spark, data_dir, "chicago_crimes").filter("primary_type IS NOT NULL")
    counts = aggregate(
        crimes, ["primary_type"], crimes="count(*)", arrests="count_if(arrest)"
    )
    unpivoted_df = counts.selectExpr(
        "primary_type",
        unpivot_expressions(
            "ranking", "incident_count", {"all": "crimes", "arrests": "arrests"}
        ),
    )
    rank_expr = "row_number() OVER (PARTITION BY ranking ORDER BY incident_count DESC, primary_type) AS type_rank"
    ranked_df = unpivoted_df.filter("incident_count > 0").selectExpr(
        "ranking", rank_expr, "primary_type", "incident_count"
    )
    return ranked_df.filter(f"type_rank <= {TOP_TYPES}")


@job
def top_arrest_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the ten Chicago crime types with the highest arrest rates."""
    crimes = load(spark, data_dir, "chicago_crimes").filter(
        "primary_type IS NOT NULL AND arrest IS NOT NULL"
    )
    rates = aggregate(
        crimes,
        ["primary_type"],
        incident_count="count(*)",
        arrest_rate="count_if(arrest) / count(*)",
    )
    return get_top_rows(
        rates, TOP_RATES, "type_rank", ["arrest_rate DESC", "primary_type"]
    )


@job
def city_monthly_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return monthly incident counts per city, with prior-month and prior-year counts and year-over-year change."""
    nyc_df = load(spark, data_dir, "arrests").selectExpr(
        "'NYC' AS city", "arrest_date AS date_text"
    )
    chicago_df = load(spark, data_dir, "chicago_crimes").selectExpr(
        "'Chicago' AS city", "date_text"
    )
    dated_df = with_column_no_inline(
        nyc_df.union(chicago_df),
        "day",
        f"date({dates.parse_mixed_timestamp('date_text')})",
        keep_null=False,
    )
    counts = aggregate(
        dated_df,
        ["city", "year(day) AS incident_year", "month(day) AS incident_month"],
        incident_count="count(*)",
    )

    def build_lag_expr(months: int) -> str:
        window_spec = f"ORDER BY incident_year * 12 + incident_month RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
        return (
            f"coalesce(sum(incident_count) OVER (PARTITION BY city {window_spec}), 0)"
        )

    lagged_df = with_columns(
        counts,
        previous_month_count=build_lag_expr(1),
        previous_year_count=build_lag_expr(12),
    )
    return with_columns(
        lagged_df, yearly_change="try_divide(incident_count, previous_year_count) - 1"
    )


@job
def crime_weekly_rhythm(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute Chicago crime counts and arrest rates by weekday and hour.

    Date-only records are grouped under a null hour rather than midnight. Records without a valid date are excluded.
    """
    crimes = with_incident_time(load(spark, data_dir, "chicago_crimes")).filter(
        "incident_ts IS NOT NULL"
    )
    hour_expr = "if(contains(date_text, ':'), hour(incident_ts), NULL) AS incident_hour"
    return aggregate(
        crimes,
        ["weekday_num", "weekday_name", hour_expr],
        crime_count="count(*)",
        arrest_rate="avg(int(arrest))",
    )


@job
def iucr_radix_codes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse each Chicago offence code (IUCR) as a base-32 integer; malformed codes yield null."""
    code_counts = aggregate(
        load(spark, data_dir, "chicago_crimes"), ["iucr"], crime_count="count(*)"
    )
    return code_counts.selectExpr(
        "iucr", f"{numbers.parse_radix_integer('iucr')} AS iucr_number", "crime_count"
    )
