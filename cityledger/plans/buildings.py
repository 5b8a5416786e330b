"""Building jobs based on city building footprints and an OpenStreetMap (OSM) extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.functions import geometry, numbers, tags
from cityledger.functions.sql import aggregate, with_columns
from cityledger.jobs import job
from cityledger.operators.columns import move_columns_first, with_tag_columns
from cityledger.operators.lookup import Lookup, with_group_stats
from cityledger.operators.ordering import with_ntile
from cityledger.operators.profile import NullCountObserver, count_nulls
from cityledger.operators.shapes import with_wkt_shape
from cityledger.operators.spatial import distance_join, intersects_join
from cityledger.plans import arrests, districts
from cityledger.plans.placement import store_placed
from cityledger.sources.catalog import Database
from cityledger.sources.csv import write_csv
from cityledger.sources.datasets import DataDir, load, load_repartitioned
from cityledger.threads import run_concurrently

NEAR_DEGREES = 0.0001125
EXPORT_PARTS = 5
FEATURE_KEY = ["element_type", "feature_id"]

_MEASURES = ("height_roof", "ground_elevation", "construction_year")

# OSM tags exported as columns.
EXPORTED_TAGS = (
    "building",
    "height",
    "building:levels",
    "building:use",
    "building:material",
    "roof:material",
    "roof:shape",
    "roof:height",
    "addr:housenumber",
    "addr:street",
    "addr:postcode",
    "addr:city",
    "addr:state",
    "addr:country",
    "addr:district",
    "addr:suburb",
    "addr:block",
    "amenity",
    "shop",
    "office",
    "leisure",
    "healthcare",
    "tourism",
    "historic",
    "memorial",
    "religion",
    "denomination",
    "man_made",
    "industrial",
    "landuse",
    "lit",
    "access",
    "wheelchair",
    "entrance",
    "nycdoitt:bin",
    "source",
    "start_date",
    "year_of_construction",
    "building:start_date",
    "historic:civilization",
    "opening_hours",
    "usage",
    "residential",
    "building:flats",
    "surface",
    "material",
)
# Subset of EXPORTED_TAGS loaded into arrests_in_buildings; the rest are too sparse to be useful there.
LOADED_TAGS = (
    "building",
    "height",
    "building:levels",
    "building:use",
    "roof:shape",
    "addr:street",
    "addr:postcode",
    "addr:state",
    "addr:suburb",
    "amenity",
    "man_made",
    "wheelchair",
    "opening_hours",
    "building:flats",
)
# Tags containing registry numbers, excluded from all CSV exports.
UNEXPORTED_TAGS = ("ref", "REF", "ref:lpc")


def profile_buildings(footprints: DataFrame) -> DataFrame:
    """Aggregate footprints by district, returning the count and the means and approximate quartiles of the measures."""
    height = numbers.nan_to_null("height_roof")
    elevation = numbers.nan_to_null("ground_elevation")
    height_quartiles, elevation_quartiles = (
        f"percentile_approx({expr}, array(0.25, 0.5, 0.75))"
        for expr in (height, elevation)
    )
    return aggregate(
        footprints,
        ["district"],
        total_buildings_in_district="count(*)",
        avg_height_roof=f"avg({height})",
        avg_ground_elevation=f"avg({elevation})",
        avg_construction_year="avg(construction_year)",
        median_construction_year="percentile_approx(construction_year, 0.5)",
        q25_ground_elevation=f"{elevation_quartiles}[0]",
        q75_ground_elevation=f"{elevation_quartiles}[2]",
        median_height_roof=f"{height_quartiles}[1]",
        q25_height_roof=f"{height_quartiles}[0]",
        q75_height_roof=f"{height_quartiles}[2]",
    )


def _load_map_buildings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return load_repartitioned(spark, data_dir, "map_features").filter(
        tags.has_tag("tag_list", "building")
    )


def _load_polygon_buildings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return with_wkt_shape(_load_map_buildings(spark, data_dir), "geom_wkt").filter(
        geometry.is_polygonal("shape")
    )


@job
def district_building_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count buildings per district, with means and approximate quartiles of height, elevation and construction year."""
    return profile_buildings(districts.placed_footprints(spark, data_dir, _MEASURES))


@job
def building_features(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write arrest features joined to district building profiles. Districts without buildings are dropped."""
    output_dir = storage.output_folder(spark, out_dir)

    def build_profile_lookup() -> Lookup:
        footprints = store_placed(
            districts.placed_footprints(spark, data_dir),
            output_dir,
            "placed_footprints",
        )
        return Lookup(profile_buildings(footprints))

    features, profile = run_concurrently(
        spark,
        lambda: arrests.get_or_build_features(spark, data_dir, output_dir),
        build_profile_lookup,
    )
    enriched_df = move_columns_first(
        profile.join(features.frame, ["district"]),
        ["arrest_key", "district", "arrest_date"],
    )
    return (
        features.with_frame(enriched_df)
        .store(output_dir, "building_features")
        .select("arrest_key", *profile.frame.columns)
    )


@job
def arrests_in_buildings(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Append arrests located inside a single-polygon building to a table, enriched with the building's tags."""
    output_dir = storage.output_folder(spark, out_dir)
    buildings = _load_map_buildings(spark, data_dir).filter(
        "startswith(geom_wkt, 'POLYGON ((')"
    )
    building_shapes = with_wkt_shape(buildings, "geom_wkt").select(
        *FEATURE_KEY, "shape"
    )
    matched_arrests, index = run_concurrently(
        spark,
        lambda: distance_join(load(spark, data_dir, "arrests"), building_shapes).drop(
            "distance"
        ),
        lambda: districts.get_nyc_index(spark, data_dir),
    )
    pairs = storage.store(
        districts.with_nyc_district(index, matched_arrests),
        f"{output_dir}/arrest_building_pairs",
    ).frame
    feature_tags = load(spark, data_dir, "map_features").drop("geom_wkt")
    matched_features = Lookup(pairs.select(*FEATURE_KEY).distinct()).join(
        feature_tags, FEATURE_KEY, "semi"
    )
    tag_lookup = Lookup(
        with_tag_columns(matched_features, "tag_list", EXPORTED_TAGS).drop("tag_list")
    )

    null_observer = NullCountObserver(
        tag_lookup.join(pairs, FEATURE_KEY).withColumnRenamed(
            "feature_id", "building_id"
        )
    )
    sparse_columns = [
        tags.column_name(key) for key in EXPORTED_TAGS if key not in LOADED_TAGS
    ]
    loaded_df = Database(spark, f"{output_dir}/database").append(
        "arrests_in_buildings", null_observer.frame.drop("lon_lat", *sparse_columns)
    )
    storage.report(spark, output_dir, "arrests_in_buildings", null_observer.figures())
    return loaded_df.select(
        "arrest_key",
        "district",
        "building_id",
        "element_type",
        "arrest_date",
        "ofns_desc",
        "building",
        "height",
        "building_levels",
        "addr_street",
        "addr_postcode",
        "amenity",
    )


@job
def arrests_near_buildings(
    spark: SparkSession, data_dir: DataDir, max_distance: float = NEAR_DEGREES
) -> DataFrame:
    """Join arrests to all buildings within ``max_distance`` (default about 10 m), with planar distance in degrees."""
    points = load(spark, data_dir, "arrests").select(
        "arrest_key", "longitude", "latitude"
    )
    pairs = distance_join(
        points,
        _load_polygon_buildings(spark, data_dir).select(*FEATURE_KEY, "shape"),
        max_distance,
    )
    return pairs.select("arrest_key", "feature_id", "element_type", "distance")


@job
def footprint_building_matches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Spatially join city footprints to the OSM buildings they intersect, since the datasets share no join key."""
    footprints = with_wkt_shape(
        load_repartitioned(spark, data_dir, "footprints"), "the_geom"
    )
    buildings = with_wkt_shape(_load_map_buildings(spark, data_dir), "geom_wkt")
    pairs = intersects_join(
        footprints.select("footprint_id", "construction_year", "shape"),
        buildings.selectExpr(
            *FEATURE_KEY,
            f"{tags.tag_value('tag_list', 'building')} AS building",
            "shape",
        ),
    )
    pairs_with_counts = with_group_stats(
        storage.materialize(pairs), ["footprint_id"], match_count="count(*)"
    )
    return pairs_with_counts.select(
        "footprint_id",
        "feature_id",
        "element_type",
        "construction_year",
        "building",
        "match_count",
    )


def _count_incidents_by_location(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    location_columns = ["longitude", "latitude"]
    complaints = districts.exclude_years(
        load(spark, data_dir, "complaints")
    ).selectExpr(*location_columns, "false AS is_arrest")
    incidents = complaints.union(
        load(spark, data_dir, "arrests").selectExpr(
            *location_columns, "true AS is_arrest"
        )
    )
    return aggregate(
        incidents,
        location_columns,
        complaints="count_if(NOT is_arrest)",
        arrests="count_if(is_arrest)",
    )


@job
def building_incident_table(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write one row per OSM building and intersecting district, with footprint statistics and incident counts.

    An incident is counted when both the building and the district cover it. A footprint is counted for every building
    it intersects. Each source is aggregated before the join so that fan-out does not inflate the counts.
    """
    output_tags = ("building", "building:levels", "amenity")
    tagged_df = with_tag_columns(
        _load_polygon_buildings(spark, data_dir), "tag_list", output_tags
    ).drop("tag_list", "geom_wkt")
    buildings, location_counts, index = run_concurrently(
        spark,
        lambda: storage.ManagedTable(tagged_df),
        lambda: storage.ManagedTable(_count_incidents_by_location(spark, data_dir)),
        lambda: districts.get_nyc_index(spark, data_dir),
    )
    building_shapes = buildings.frame.select(*FEATURE_KEY, "shape")
    footprints = with_wkt_shape(
        load_repartitioned(spark, data_dir, "footprints"), "the_geom"
    ).select(*_MEASURES, "shape")
    matched_locations, matched_footprints = run_concurrently(
        spark,
        lambda: distance_join(location_counts.frame, building_shapes),
        lambda: intersects_join(footprints, building_shapes),
    )
    group_keys = [*FEATURE_KEY, "district"]
    count_exprs = {"complaint_count": "sum(complaints)", "arrest_count": "sum(arrests)"}
    incident_counts = aggregate(
        districts.with_nyc_district(index, matched_locations), group_keys, **count_exprs
    )
    avg_exprs = {
        f"avg_{name}": f"avg({numbers.finite_or_null(f'double({name})')})"
        for name in _MEASURES
    }
    footprint_stats = aggregate(
        matched_footprints, FEATURE_KEY, footprint_count="count(*)", **avg_exprs
    )

    joined_df = index.place_shapes(buildings.frame).join(
        incident_counts, group_keys, "left"
    )
    joined_df = joined_df.join(footprint_stats, FEATURE_KEY, "left").fillna(
        0, [*count_exprs, "footprint_count"]
    )
    columns = [
        "feature_id",
        "element_type",
        "district",
        *map(tags.column_name, output_tags),
        *count_exprs,
        "footprint_count",
    ]
    result_df = store_placed(
        joined_df.select(*columns, *avg_exprs),
        storage.output_folder(spark, out_dir),
        "building_incidents",
    )
    buildings.discard()
    location_counts.discard()
    return result_df


@job
def prepare_building_exports(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Export the city's OSM polygon buildings as CSV: with JSON tags, flattened, and flattened in five partitions.

    The flattened exports omit tag columns that are entirely null.
    """
    output_dir = storage.output_folder(spark, out_dir)
    nyc_buildings = districts.get_nyc_index(spark, data_dir).shapes_within(
        _load_polygon_buildings(spark, data_dir), FEATURE_KEY
    )
    buildings = storage.store(nyc_buildings, f"{output_dir}/buildings").frame

    flattened_df = with_tag_columns(
        buildings, "tag_list", EXPORTED_TAGS, loose=True
    ).drop("tag_list")
    partitioned_df = with_ntile(flattened_df, "export_part", FEATURE_KEY, EXPORT_PARTS)
    null_stats = count_nulls(partitioned_df.drop("export_part"))
    storage.report(spark, output_dir, "buildings", null_stats)
    all_null_columns = [
        name
        for name in map(tags.column_name, EXPORTED_TAGS)
        if null_stats["null_counts"][name] == null_stats["row_count"]
    ]
    export_df = partitioned_df.drop(*all_null_columns)

    json_tags_df = with_columns(
        buildings, tag_list=f"to_json({tags.drop_tags('tag_list', UNEXPORTED_TAGS)})"
    )
    run_concurrently(
        spark,
        lambda: write_csv(json_tags_df, f"{output_dir}/buildings.csv"),
        lambda: write_csv(
            export_df.drop("export_part"), f"{output_dir}/building_columns.csv"
        ),
        lambda: write_csv(
            export_df.orderBy("export_part", *FEATURE_KEY),
            f"{output_dir}/building_parts.csv",
            "export_part",
        ),
    )
    return move_columns_first(
        partitioned_df, ["feature_id", "element_type", "export_part"]
    )


@job
def building_tag_null_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the OSM buildings with and without each tag."""
    tag_key_expr = (
        f"explode(array_distinct({tags.drop_incomplete_tags('tag_list')}.k)) AS tag_key"
    )
    tag_counts = storage.ManagedTable(
        aggregate(
            _load_map_buildings(spark, data_dir).selectExpr(tag_key_expr),
            ["tag_key"],
            filled_count="count(*)",
        ),
        buildings="coalesce(max(filled_count), 0)",
    )
    # Every building has the building tag, so the largest count is the number of buildings.
    building_count = f"{tag_counts.figures['buildings']}L"
    return tag_counts.frame.selectExpr(
        "*",
        f"{building_count} - filled_count AS null_count",
        f"{building_count} AS row_count",
    )
