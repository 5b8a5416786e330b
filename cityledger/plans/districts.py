"""NYC and Chicago district layers, and the spatial joins that assign districts as the first step of most jobs.

Each input row yields one output row per matching district. Boundaries are included and polygon holes are excluded.
Rows without finite coordinates or a parseable geometry are dropped. Point-in-polygon joins require no shuffle.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.functions import dates
from cityledger.functions.sql import (
    aggregate,
    with_column_no_inline,
    named,
    struct,
    with_columns,
)
from cityledger.operators.shapes import with_geojson_shape, with_wkt_shape
from cityledger.operators.zones import ZoneIndex
from cityledger.sources.datasets import DataDir, load, load_repartitioned, locate

# In complaint dates, this year is a typo for 2025.
MISTYPED_YEAR = 1025
COMPLAINT_MONTH = ["district", "crime_year", "crime_month"]
ARREST_MONTH = ["district", "arrest_year", "arrest_month"]

_indexes: dict[str, tuple[SparkSession, str, ZoneIndex]] = {}
_index_lock = threading.Lock()


def _get_cached_index(
    spark: SparkSession, path: str, load_zones: Callable[[], DataFrame]
) -> ZoneIndex:
    """Return a layer's spatial index, cached per session and file version because boundaries rarely change."""
    version = storage.fingerprint(spark, path)
    with _index_lock:
        cached_session, cached_version, index = _indexes.get(path, (None, None, None))
        if (
            cached_session is not spark
            or cached_version != version
            or not storage.exists(spark, index.path)
        ):
            index = ZoneIndex(load_zones())
            _indexes[path] = (spark, version, index)
        return index


def load_nyc_zones(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load ``district``, ``objectid`` and ``shape`` for NYC districts with a parseable geometry."""
    features = with_geojson_shape(load(spark, data_dir, "nyc_districts"), "geom_json")
    return features.selectExpr("boro_cd AS district", "objectid", "shape")


def get_nyc_index(spark: SparkSession, data_dir: DataDir) -> ZoneIndex:
    """Return the spatial index of NYC districts, with attributes ``district`` and ``objectid``."""
    return _get_cached_index(
        spark,
        locate(spark, data_dir, "nyc_districts"),
        lambda: load_nyc_zones(spark, data_dir),
    )


def get_chicago_index(spark: SparkSession, data_dir: DataDir) -> ZoneIndex:
    """Return the spatial index of Chicago police districts, with attributes ``dist_num`` and ``dist_label``."""

    def load_zones() -> DataFrame:
        return with_wkt_shape(
            load(spark, data_dir, "chicago_districts"), "the_geom"
        ).drop("the_geom")

    return _get_cached_index(
        spark, locate(spark, data_dir, "chicago_districts"), load_zones
    )


def with_nyc_district(
    index: ZoneIndex, points: DataFrame, keep_unplaced: bool = False
) -> DataFrame:
    """Add each point's ``district`` to a batch or streaming DataFrame."""
    return index.place_points(points, keep_unplaced=keep_unplaced).drop("objectid")


def exclude_years(
    complaints: DataFrame, excluded_years: Sequence[int] = (MISTYPED_YEAR,)
) -> DataFrame:
    """Filter out complaints with a start date in ``excluded_years``, keeping those without a date."""
    for year in excluded_years:
        complaints = complaints.filter(
            f"NOT {dates.is_date_in_year('cmplnt_fr_dt', year)}"
        )
    return complaints


def assign_complaint_districts(
    index: ZoneIndex,
    complaints: DataFrame,
    excluded_years: Sequence[int] = (MISTYPED_YEAR,),
) -> DataFrame:
    """Filter out complaints in ``excluded_years`` and add ``district`` to the rest."""
    return with_nyc_district(index, exclude_years(complaints, excluded_years))


def placed_complaints(
    spark: SparkSession,
    data_dir: DataDir,
    excluded_years: Sequence[int] = (MISTYPED_YEAR,),
) -> DataFrame:
    return assign_complaint_districts(
        get_nyc_index(spark, data_dir),
        load(spark, data_dir, "complaints"),
        excluded_years,
    )


def placed_arrests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return with_nyc_district(
        get_nyc_index(spark, data_dir), load(spark, data_dir, "arrests")
    )


def placed_cameras(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return with_nyc_district(
        get_nyc_index(spark, data_dir), load(spark, data_dir, "cameras")
    )


def placed_crimes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load Chicago crimes with spatially joined ``dist_num`` and ``dist_label``, leaving ``district`` as reported."""
    return get_chicago_index(spark, data_dir).place_points(
        load(spark, data_dir, "chicago_crimes")
    )


def assign_shape_districts(
    index: ZoneIndex,
    df: DataFrame,
    key_column: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Parse the WKT in ``the_geom`` and return one row per input row and intersecting district.

    ``columns`` are SQL expressions to select alongside the key and may reference the parsed ``shape``. By default,
    all columns are kept.
    """
    shapes = with_wkt_shape(df, "the_geom")
    projected_df = (
        shapes if columns is None else shapes.selectExpr(key_column, *columns, "shape")
    )
    return index.place_shapes(projected_df).drop("objectid")


def placed_landmarks(
    spark: SparkSession, data_dir: DataDir, columns: Sequence[str] | None = None
) -> DataFrame:
    landmarks = load_repartitioned(spark, data_dir, "landmarks")
    return assign_shape_districts(
        get_nyc_index(spark, data_dir), landmarks, "landmark_id", columns
    )


def placed_footprints(
    spark: SparkSession, data_dir: DataDir, columns: Sequence[str] | None = None
) -> DataFrame:
    footprints = load_repartitioned(spark, data_dir, "footprints")
    return assign_shape_districts(
        get_nyc_index(spark, data_dir), footprints, "footprint_id", columns
    )


def with_point(df: DataFrame) -> DataFrame:
    return with_columns(df, point=struct(x="longitude", y="latitude"))


def _with_date_parts(
    df: DataFrame, date_column: str, prefix: str, keep_undated: bool
) -> DataFrame:
    dated_df = with_column_no_inline(
        df, "_day", dates.parse_us_date(date_column), keep_undated
    )
    return dated_df.selectExpr(
        "* EXCEPT (_day)", *named(dates.date_parts("_day", prefix))
    )


def with_complaint_date(complaints: DataFrame, keep_undated: bool = True) -> DataFrame:
    """Add ``crime_year``, ``crime_month`` and ``crime_day`` from the complaint start date."""
    return _with_date_parts(complaints, "cmplnt_fr_dt", "crime", keep_undated)


def with_arrest_date(arrests: DataFrame, keep_undated: bool = True) -> DataFrame:
    """Add ``arrest_year``, ``arrest_month`` and ``arrest_day``."""
    return _with_date_parts(arrests, "arrest_date", "arrest", keep_undated)


def aggregate_complaints_by_month(
    spark: SparkSession, data_dir: DataDir, /, **agg_exprs: str
) -> DataFrame:
    """Compute named SQL aggregates by district and month, excluding complaints without a valid date."""
    dated_df = with_complaint_date(
        placed_complaints(spark, data_dir), keep_undated=False
    )
    return aggregate(dated_df, COMPLAINT_MONTH, **agg_exprs)
