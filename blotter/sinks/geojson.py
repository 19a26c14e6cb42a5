"""Write rows as GeoJSON FeatureCollections with longitude/latitude coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from blotter.functions.geometry import map_area, map_line
from blotter.functions.json import serialize_json
from blotter.sinks.documents import write_json_arrays

# FeatureCollection header declaring the CRS84 (longitude/latitude) coordinate reference system.
_FEATURE_COLLECTION_PREFIX = (
    '{"type":"FeatureCollection",'
    '"crs":{"type":"name","properties":{"name":"urn:ogc:def:crs:OGC:1.3:CRS84"}},'
    '"features":['
)


def point_geometry(lon: str, lat: str) -> str:
    """Build a SQL expression for a Point, which is null if `lon` is null."""
    return _geometry("Point", lon, f"array({lon}, {lat})")


def line_geometry(line: str) -> str:
    """Build a SQL expression for a LineString, which is null if `line` is null."""
    return _geometry("LineString", line, map_line(line, _position))


def area_geometry(area: str) -> str:
    """Build a SQL expression for a MultiPolygon, which is null if `area` is null."""
    return _geometry("MultiPolygon", area, map_area(area, _position))


def feature(properties: str, geometry: str, feature_id: str | None = None) -> str:
    """Build SQL to serialize a feature as JSON, keeping nulls. `properties` is a struct or map."""
    members = {
        "type": "'Feature'",
        "id": feature_id,
        "properties": properties,
        "geometry": geometry,
    }
    struct_args = ", ".join(
        f"'{name}', {value}" for name, value in members.items() if value
    )
    return serialize_json(f"named_struct({struct_args})")


def write_feature_collections(
    df: DataFrame,
    feature_expr: str,
    folder: str,
    order: Sequence[Column] = (),
    gzip_copy: bool = False,
    required_names: Sequence[str] = (),
) -> list[str]:
    """Write one FeatureCollection per file `name`. Build `feature_expr` with `feature`."""
    return write_json_arrays(
        df,
        feature_expr,
        folder,
        order,
        _FEATURE_COLLECTION_PREFIX,
        "]}",
        gzip_copy,
        required_names,
    )


def _geometry(geometry_type: str, source: str, coordinates: str) -> str:
    struct_expr = (
        f"named_struct('type', '{geometry_type}', 'coordinates', {coordinates})"
    )
    return f"IF({source} IS NULL, NULL, {struct_expr})"


def _position(vertex: str) -> str:
    return f"array({vertex}.x, {vertex}.y)"
