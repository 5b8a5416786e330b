"""Jobs that analyze the proximity of incidents to each other and to cameras, independent of districts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cityledger.functions import dates, geometry, numbers
from cityledger.functions.sql import aggregate, with_column_no_inline, with_columns
from cityledger.jobs import job
from cityledger.operators import neighbours
from cityledger.operators.lookup import Lookup
from cityledger.plans.districts import exclude_years
from cityledger.sources.datasets import DataDir, load
from cityledger.storage import ManagedTable, materialize
from cityledger.threads import run_concurrently

HEXAGON_SIDE = 0.005
# Distances in microdegrees.
CAMERA_RADIUS = 10_000
HOT_SPOT_RADIUS = 1_000
NEAR_REPEAT_RADIUS = 2_000
# A DBSCAN core point needs both a minimum count and a minimum share (1 in N) of all complaints within its radius.
HOT_SPOT_MINIMUM = 5
HOT_SPOT_ONE_IN = 5_000
NEAR_REPEAT_DAYS = 14


def _quantize_coordinates(points: DataFrame) -> DataFrame:
    """Filter to rows with valid coordinates and add ``x`` and ``y`` in integer microdegrees."""
    valid_df = points.filter(geometry.is_valid_lon_lat())
    return with_columns(
        valid_df,
        x=numbers.to_microdegrees("longitude"),
        y=numbers.to_microdegrees("latitude"),
    )


@job
def arrests_at_complaint_spots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """For each arrest with complaints at its exact coordinates, count them in total and those starting that day."""
    coord_cols = ["longitude", "latitude"]
    complaints = load(spark, data_dir, "complaints").filter(
        geometry.has_finite_coordinates()
    )
    daily_counts = Lookup(
        aggregate(
            complaints,
            [*coord_cols, f"{dates.parse_us_date('cmplnt_fr_dt')} AS day"],
            same_day="count(*)",
        )
    )
    location_counts = Lookup(
        aggregate(daily_counts.frame, coord_cols, complaints_at_spot="sum(same_day)")
    )
    arrests = with_columns(
        load(spark, data_dir, "arrests"), day=dates.parse_us_date("arrest_date")
    )
    return daily_counts.join(
        location_counts.join(arrests, coord_cols), [*coord_cols, "day"], "left"
    ).selectExpr(
        "arrest_key",
        "latitude",
        "longitude",
        "complaints_at_spot",
        "coalesce(same_day, 0) AS complaints_same_day",
    )


@job
def nearest_camera(
    spark: SparkSession, data_dir: DataDir, radius: int = CAMERA_RADIUS
) -> DataFrame:
    """Find each complaint's nearest camera within ``radius`` (0.01 degrees by default), breaking ties by lowest ID."""
    complaints = _quantize_coordinates(load(spark, data_dir, "complaints"))
    cameras = aggregate(
        _quantize_coordinates(load(spark, data_dir, "cameras")),
        ["x", "y"],
        site="min(camera_id)",
    )
    complaint_locations, camera_sites = run_concurrently(
        spark,
        lambda: materialize(complaints.select("x", "y").distinct()),
        lambda: materialize(cameras),
    )
    nearest = Lookup(
        neighbours.find_nearest_site(complaint_locations, camera_sites, radius)
    )
    return nearest.join(complaints, ["x", "y"], "left").selectExpr(
        "cmplnt_num", "site AS camera_id", "sqrt(squared_distance) / 1e6 AS distance"
    )


@job
def hexagon_incident_counts(
    spark: SparkSession, data_dir: DataDir, side: float = HEXAGON_SIDE
) -> DataFrame:
    """Count complaints and arrests per hexagonal grid cell. Unlike districts, the cells are uniform in size."""
    complaints = load(spark, data_dir, "complaints").selectExpr(
        "longitude", "latitude", "false AS is_arrest"
    )
    points = complaints.union(
        load(spark, data_dir, "arrests").selectExpr("longitude", "latitude", "true")
    )
    cells = with_columns(
        points.filter(geometry.is_valid_lon_lat()),
        cell=geometry.point_to_hexagon("longitude", "latitude", side),
    )
    counts = aggregate(
        cells,
        ["cell.q AS hex_q", "cell.r AS hex_r"],
        complaint_count="count_if(NOT is_arrest)",
        arrest_count="count_if(is_arrest)",
    )
    longitude, latitude = geometry.hexagon_centre("hex_q", "hex_r", side)
    return counts.selectExpr(
        "hex_q",
        "hex_r",
        f"{longitude} AS centre_longitude",
        f"{latitude} AS centre_latitude",
        "complaint_count",
        "arrest_count",
    )


@job
def complaint_hot_spots(
    spark: SparkSession, data_dir: DataDir, radius: int = HOT_SPOT_RADIUS
) -> DataFrame:
    """Cluster complaint locations with DBSCAN and label each with its role and cluster."""
    locations = ManagedTable(
        aggregate(
            _quantize_coordinates(load(spark, data_dir, "complaints")),
            ["x", "y"],
            weight="count(*)",
        ),
        complaints="coalesce(sum(weight), 0)",
    )
    min_samples = max(
        HOT_SPOT_MINIMUM, math.ceil(locations.figures["complaints"] / HOT_SPOT_ONE_IN)
    )
    return neighbours.run_dbscan(locations.frame, radius, min_samples).selectExpr(
        "x AS spot_x",
        "y AS spot_y",
        "weight AS complaint_count",
        "role AS spot_role",
        "cluster_x",
        "cluster_y",
    )


@job
def complaint_near_repeats(
    spark: SparkSession,
    data_dir: DataDir,
    radius: int = NEAR_REPEAT_RADIUS,
    days: int = NEAR_REPEAT_DAYS,
) -> DataFrame:
    """For each complaint, count same-offence complaints within ``radius`` and up to ``days`` days before or after it.

    Crime tends to recur at or near the same location for a short period. Same-day complaints are not paired because
    their order is unknown. Complaints without an offence, valid coordinates or a valid date are excluded.
    """
    complaints = exclude_years(load(spark, data_dir, "complaints")).filter(
        "ofns_desc IS NOT NULL"
    )
    dated = with_column_no_inline(
        _quantize_coordinates(complaints),
        "began_on",
        dates.parse_us_date("cmplnt_fr_dt"),
        keep_null=False,
    )
    events = dated.selectExpr(
        "cmplnt_num", "ofns_desc AS kind", "x", "y", "unix_date(began_on) AS day"
    )
    return neighbours.count_near_repeats(
        events, radius, days, carried=["cmplnt_num"]
    ).selectExpr(
        "cmplnt_num",
        "kind AS ofns_desc",
        "date_from_unix_date(day) AS began_on",
        *(f"{name} AS {name}_count" for name in ("earlier", "later", "same_spot")),
        "days_since AS days_since_last",
    )
