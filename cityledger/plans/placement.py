"""Jobs that spatially join incidents and map layers to districts, persist the results, and validate geometries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.functions import geometry
from cityledger.functions.sql import aggregate, named
from cityledger.jobs import job
from cityledger.operators.lookup import with_group_stats
from cityledger.operators.shapes import with_geojson_shape, with_wkt_shape
from cityledger.plans import districts
from cityledger.plans.districts import MISTYPED_YEAR
from cityledger.sources.csv import write_csv
from cityledger.sources.datasets import DataDir, load, load_repartitioned
from cityledger.sources.geojson import read_features, write_features
from cityledger.sources.schemas import SCHEMAS

DISTRICT_COUNT = "size(collect_set(district))"
COMPLAINTS_VIEW = "complaints_by_district"

_SHAPE_SUMMARY = {
    "vertex_count": geometry.vertex_count("shape"),
    **{bound: f"shape.{bound}" for bound in geometry.BBOX_FIELDS},
    "geom_wkt": geometry.to_wkt("shape"),
}


def store_placed(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite ``output_dir/name`` and report its row and district counts. Low counts suggest a broken layer."""
    result = storage.store(
        df, f"{output_dir}/{name}", rows="count(*)", districts=DISTRICT_COUNT
    )
    storage.report(df.sparkSession, output_dir, name, result.figures)
    return result.frame


def store_placed_cameras(
    spark: SparkSession, data_dir: DataDir, output_dir: str
) -> DataFrame:
    cameras = districts.with_point(districts.placed_cameras(spark, data_dir))
    cameras_with_counts = with_group_stats(
        cameras, ["district"], cameras_in_district="count(*)"
    )
    return store_placed(cameras_with_counts, output_dir, "placed_cameras")


def store_placed_landmarks(
    spark: SparkSession, data_dir: DataDir, output_dir: str
) -> DataFrame:
    select_exprs = ["* EXCEPT (landmark_id, the_geom, shape)", "shape AS geometry"]
    return store_placed(
        districts.placed_landmarks(spark, data_dir, select_exprs),
        output_dir,
        "placed_landmarks",
    )


def store_placed_crimes(
    spark: SparkSession, data_dir: DataDir, output_dir: str
) -> DataFrame:
    crimes = districts.with_point(districts.placed_crimes(spark, data_dir))
    return storage.store(crimes, f"{output_dir}/placed_crimes").frame


@job
def complaints_by_district(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    excluded_years: Sequence[int] = (MISTYPED_YEAR,),
) -> DataFrame:
    """Write each complaint with its New York district and point geometry, skipping ``excluded_years``."""
    complaints = districts.with_point(
        districts.placed_complaints(spark, data_dir, excluded_years)
    )
    stored_df = store_placed(
        complaints, storage.output_folder(spark, out_dir), "placed_complaints"
    )
    return stored_df.select(
        "cmplnt_num", "district", "cmplnt_fr_dt", "ofns_desc", "latitude", "longitude"
    )


@job
def arrests_by_district(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write each arrest with its New York district and point geometry."""
    arrests = districts.with_point(districts.placed_arrests(spark, data_dir))
    stored_df = store_placed(
        arrests, storage.output_folder(spark, out_dir), "placed_arrests"
    )
    return stored_df.select(
        "arrest_key", "district", "arrest_date", "ofns_desc", "latitude", "longitude"
    )


@job
def chicago_crimes_by_district(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write each Chicago crime with both its spatially matched police district and its reported district."""
    stored_df = store_placed_crimes(
        spark, data_dir, storage.output_folder(spark, out_dir)
    )
    return stored_df.select(
        "id",
        "updated_on",
        "primary_type",
        "district",
        "dist_num",
        "dist_label",
        "latitude",
        "longitude",
    )


@job
def cameras_by_district(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Assign street cameras to districts and write each with its district's camera count."""
    stored_df = store_placed_cameras(
        spark, data_dir, storage.output_folder(spark, out_dir)
    )
    return stored_df.select(
        "camera_id", "district", "latitude", "longitude", "cameras_in_district"
    )


@job
def landmarks_by_district(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write one row per landmark and intersecting district, including the landmark's parsed geometry."""
    stored_df = store_placed_landmarks(
        spark, data_dir, storage.output_folder(spark, out_dir)
    )
    return stored_df.select("landmark_id", "district", "style_prim")


@job
def footprints_by_district(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the building footprints, plus a second table with one row per footprint and intersecting district."""
    output_dir = storage.output_folder(spark, out_dir)
    attributes = [
        "construction_year",
        "ground_elevation",
        "height_roof",
        "geometry_source",
        "last_status_type",
    ]
    projected = load_repartitioned(spark, data_dir, "footprints").select(
        "footprint_id", "the_geom", *attributes
    )
    footprints = storage.store(projected, f"{output_dir}/footprints").frame
    joined = districts.assign_shape_districts(
        districts.get_nyc_index(spark, data_dir), footprints, "footprint_id"
    )
    return store_placed(joined, output_dir, "placed_footprints").select(
        "footprint_id", "district", *attributes
    )


@job
def district_month_counts(
    spark: SparkSession,
    data_dir: DataDir,
    excluded_years: Sequence[int] = (MISTYPED_YEAR,),
) -> DataFrame:
    """Count complaints per district and month. Undated complaints are grouped under a null month.

    Also registers the complaints and their districts as the temporary view ``complaints_by_district``.
    """
    complaints = districts.placed_complaints(spark, data_dir, excluded_years)
    districts.with_complaint_date(complaints).createOrReplaceTempView(COMPLAINTS_VIEW)
    return spark.sql(
        f"SELECT district, crime_year, crime_month, count(*) AS total_crimes_dist FROM {COMPLAINTS_VIEW} GROUP BY ALL"
    )


@job
def chicago_district_mismatch(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count Chicago crimes by reported district and status: match, mismatch, outside all districts or no location."""
    location_cols = ["district", "longitude", "latitude"]
    location_counts = aggregate(
        load(spark, data_dir, "chicago_crimes"), location_cols, crimes="count(*)"
    )
    joined = districts.get_chicago_index(spark, data_dir).place_points(
        location_counts, keep_unplaced=True
    )
    status_expr = f"""
        CASE WHEN NOT {geometry.has_finite_coordinates()} THEN 'no_location'
             WHEN count(dist_num) = 0 THEN 'outside'
             WHEN any(dist_num = district) THEN 'match'
             ELSE 'mismatch' END"""
    classified = aggregate(joined, [*location_cols, "crimes"], status=status_expr)
    return aggregate(classified, ["district", "status"], crime_count="sum(crimes)")


@job
def district_layer_export(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Export the New York districts as CSV with WKT geometries, bounding boxes, and polygon, ring and vertex counts."""
    features = with_geojson_shape(
        load(spark, data_dir, "nyc_districts"), "geom_json", keep_unreadable=True
    )
    layer = features.selectExpr(
        "boro_cd AS district",
        "objectid",
        f"{geometry.geojson_type('shape')} AS geometry_type",
        "array_size(shape.parts) AS polygon_count",
        f"{geometry.path_count('shape')} AS ring_count",
        *named(_SHAPE_SUMMARY),
    )
    write_csv(layer, f"{storage.output_folder(spark, out_dir)}/districts.csv")
    return layer


@job
def wkt_geometry_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flag which landmark and footprint geometries can be parsed, and convert those to normalized WKT."""
    landmarks, footprints = (
        load_repartitioned(spark, data_dir, layer).selectExpr(
            f"'{layer}' AS layer", f"{key} AS shape_id", "the_geom"
        )
        for layer, key in (("landmarks", "landmark_id"), ("footprints", "footprint_id"))
    )
    return with_wkt_shape(
        landmarks.union(footprints), "the_geom", keep_unreadable=True
    ).selectExpr(
        "layer",
        "shape_id",
        "shape IS NOT NULL AS readable",
        "shape.kind AS geometry_kind",
        *named(_SHAPE_SUMMARY),
    )


@job
def arrest_points_geojson(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Export arrests with parseable WKT as GeoJSON FeatureCollections, and read the features back."""
    path = f"{storage.output_folder(spark, out_dir)}/arrests.geojson"
    arrests = with_wkt_shape(load_repartitioned(spark, data_dir, "arrests"), "lon_lat")
    write_features(
        arrests.selectExpr(
            "* EXCEPT (shape, lon_lat)", f"{geometry.to_geojson('shape')} AS geometry"
        ),
        path,
    )
    return read_features(spark, path, SCHEMAS["arrests"]).selectExpr(
        "arrest_key",
        *named(geometry.geojson_summary("geometry")),
        "arrest_date",
        "ofns_desc",
        "pd_desc",
    )
