"""Parse WKT and GeoJSON into geometry columns."""

from pyspark.sql import DataFrame

from cityledger.functions import geometry
from cityledger.functions.sql import with_column_no_inline


def with_wkt_shape(
    df: DataFrame, wkt_expr: str, keep_unreadable: bool = False
) -> DataFrame:
    """Add a ``shape`` column parsed from WKT. Rows that fail to parse are dropped unless ``keep_unreadable`` is set."""
    return with_column_no_inline(
        df, "shape", geometry.from_wkt(wkt_expr), keep_unreadable
    )


def with_geojson_shape(
    df: DataFrame, geojson_expr: str, keep_unreadable: bool = False
) -> DataFrame:
    """Add a ``shape`` column parsed from a GeoJSON Polygon or MultiPolygon."""
    return with_column_no_inline(
        df, "shape", geometry.polygon_from_geojson(geojson_expr), keep_unreadable
    )
