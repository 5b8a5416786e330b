"""Explicit schemas for the input datasets. Schemas are never inferred, so upstream schema changes fail fast."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "complaints": """
        cmplnt_num BIGINT, addr_pct_cd BIGINT, boro_nm STRING, cmplnt_fr_dt STRING, cmplnt_fr_tm STRING,
        rpt_dt STRING, ky_cd INT, ofns_desc STRING, pd_cd INT, crm_atpt_cptd_cd STRING, law_cat_cd STRING,
        prem_typ_desc STRING, susp_age_group STRING, susp_race STRING, susp_sex STRING, vic_age_group STRING,
        vic_race STRING, vic_sex STRING, x_coord_cd INT, y_coord_cd INT, latitude DOUBLE, longitude DOUBLE""",
    "arrests": """
        arrest_key BIGINT, arrest_date STRING, pd_cd INT, pd_desc STRING, ky_cd INT, ofns_desc STRING,
        law_code STRING, law_cat_cd STRING, arrest_boro STRING, arrest_precinct BIGINT, jurisdiction_code INT,
        age_group STRING, perp_sex STRING, perp_race STRING, x_coord_cd INT, y_coord_cd INT, latitude DOUBLE,
        longitude DOUBLE, lon_lat STRING""",
    "chicago_crimes": """
        id BIGINT, case_number STRING, date_text STRING, block STRING, iucr STRING, primary_type STRING,
        description STRING, location_description STRING, arrest BOOLEAN, domestic BOOLEAN, beat INT,
        district BIGINT, ward INT, community_area INT, fbi_code STRING, x_coordinate INT, y_coordinate INT,
        crime_year INT, updated_on STRING, latitude DOUBLE, longitude DOUBLE, location_text STRING""",
    "nyc_districts": "boro_cd BIGINT, objectid BIGINT, geom_json STRING",
    "chicago_districts": "dist_num BIGINT, dist_label STRING, the_geom STRING",
    "cameras": "camera_id BIGINT, camera_name STRING, latitude DOUBLE, longitude DOUBLE",
    "landmarks": """
        landmark_id BIGINT, the_geom STRING, borough STRING, des_addres STRING, style_prim STRING,
        style_sec STRING, mat_prim STRING, date_low INT, notes STRING""",
    "footprints": """
        footprint_id BIGINT, the_geom STRING, construction_year INT, geometry_source STRING,
        ground_elevation DOUBLE, height_roof DOUBLE, last_status_type STRING""",
    "map_features": """
        feature_id BIGINT, element_type STRING, geom_wkt STRING, tag_list ARRAY<STRUCT<k: STRING, v: STRING>>""",
    "district_pixels": "district BIGINT, r INT, g INT, b INT",
    "map_images": "file_path STRING, file_bytes BINARY",
    "pattern_lines": "file_name STRING, line_no BIGINT, line_text STRING",
}


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that Catalyst can optimize as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
