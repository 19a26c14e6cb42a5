"""Read GeoJSON features into rows with an explicit schema.

Each row has the declared properties plus a `geometry` struct of `type` and `coordinates`. Declare
the coordinates as `POSITION_TYPE` to decode with `POINT_GEOMETRY`, or as `JSON_TEXT_TYPE` for
`LINE_GEOMETRY` and `AREA_GEOMETRY`. Each expression returns null for other geometry types.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.geometry import map_area, map_line, point
from blotter.functions.json import parse_json_strict
from blotter.functions.sql import text
from blotter.operators.layout import evaluate_once, spread
from blotter.sources.json_arrays import read_gzip_blocks, read_json_chunks

POSITION_TYPE = "array<double>"
JSON_TEXT_TYPE = "string"


def _vertex(position: str) -> str:
    return point(f"get({position}, 0)", f"get({position}, 1)")


_LINE = "from_json(geometry.coordinates, 'array<array<double>>')"
_POLYGONS = """from_json(CASE WHEN geometry.coordinates NOT RLIKE '[0-9]' THEN NULL
    WHEN geometry.type = 'MultiPolygon' THEN geometry.coordinates
    WHEN geometry.type = 'Polygon' THEN concat('[', geometry.coordinates, ']')
    END, 'array<array<array<array<double>>>>')"""

POINT_GEOMETRY = f"IF(geometry.type = 'Point', {_vertex('geometry.coordinates')}, NULL)"
LINE_GEOMETRY = f"IF(geometry.type = 'LineString', {map_line(_LINE, _vertex)}, NULL)"
AREA_GEOMETRY = map_area(_POLYGONS, _vertex)


def parse_documents(
    documents: DataFrame,
    column: str,
    properties: Mapping[str, str],
    coordinates_type: str = POSITION_TYPE,
) -> DataFrame:
    """Parse each FeatureCollection into a new `features` array column.

    The array is null if the document is null, is invalid JSON or has no features array. Documents
    are parsed in a single pass. On a schema mismatch, parsing falls back to one feature at a time
    so that only the mismatched value becomes null.
    """
    features = _parse_features(column, properties, coordinates_type)
    return evaluate_once(
        spread(documents).selectExpr("*", f"{features} AS features"), "features"
    )


def explode_features(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode `parse_documents` output into `keys`, zero-based `feature_no` and feature fields."""
    features = documents.selectExpr(
        *keys, "posexplode(features) AS (feature_no, feature)"
    )
    return features.selectExpr(
        *keys, "feature_no", "feature.properties.*", "feature.geometry"
    )


def read_features(
    spark: SparkSession,
    paths: Sequence[str],
    properties: Mapping[str, str] | None,
    coordinates_type: str = POSITION_TYPE,
    intact: Sequence[str] = (),
) -> DataFrame:
    """Read features from FeatureCollection files in any layout, with `path`, `id` and `place`.

    `place` is a sort key for the original order within a file. If `properties` is not declared,
    they are returned as a single string map. Files with one feature per line, as written by this
    library and GDAL, are read in parallel; other files are read by one task each. A corrupt file
    fails the read. See `read_json_chunks` for `intact`.
    """
    return _parse_feature_chunks(
        read_json_chunks(spark, paths, "features", intact), properties, coordinates_type
    )


def read_feature_lines(
    spark: SparkSession, paths: Sequence[str], properties: Mapping[str, str]
) -> DataFrame:
    """Read newline-delimited GeoJSON Points like `read_features`; `place` sorts by file name."""
    chunks = spark.read.text(list(paths)).selectExpr(
        "_metadata.file_path AS path",
        """struct(_metadata.file_name, _metadata.file_block_start AS split,
            monotonically_increasing_id() AS line) AS piece""",
        """concat('{"features":[', value, ']}') AS text""",
    )
    return _parse_feature_chunks(chunks, properties, POSITION_TYPE)


def read_gzip_features(
    spark: SparkSession, paths: Sequence[str], properties: Mapping[str, str]
) -> DataFrame:
    """Read Point features from this library's gzip copies, with `path` and `feature_no`."""
    schema = text(f"array<struct<{_feature_schema(properties, POSITION_TYPE)}>>")
    parsed = f"from_json(elements, {schema}, map('mode', 'FAILFAST'))"
    return (
        read_gzip_blocks(spark, paths)
        .selectExpr("path", "first", f"posexplode({parsed}) AS (place, feature)")
        .selectExpr(
            "path",
            "feature.properties.*",
            "feature.geometry",
            "first + place AS feature_no",
        )
    )


def _parse_feature_chunks(
    chunks: DataFrame, properties: Mapping[str, str] | None, coordinates_type: str
) -> DataFrame:
    error_expr = "raise_error('Not a FeatureCollection: ' || path)"
    features = f"coalesce({_parse_features('text', properties, coordinates_type)}, {error_expr})"
    return chunks.selectExpr(
        "path", "piece", f"posexplode({features}) AS (nth, found)"
    ).selectExpr(
        "path",
        "found.id",
        "found.properties.*" if properties else "found.properties",
        "found.geometry",
        "struct(piece.*, nth) AS place",
    )


def _parse_features(
    document: str, properties: Mapping[str, str] | None, coordinates_type: str
) -> str:
    schema = _feature_schema(properties, coordinates_type)
    strict_expr = parse_json_strict(
        document, f"struct<features:array<struct<{schema}>>>"
    )
    string_schema = text(
        _feature_schema(
            properties and dict.fromkeys(properties, "string"), JSON_TEXT_TYPE
        )
    )
    position = "f.geometry.coordinates"
    if coordinates_type != JSON_TEXT_TYPE:
        position = f"from_json({position}, '{coordinates_type}')"
    fallback_expr = f"""transform(
        transform({parse_json_strict(document, "struct<features:array<string>>")}.features,
            source -> from_json(source, {string_schema})),
        f -> named_struct(
            'id', f.id,
            'properties', try_cast(f.properties AS {_property_type(properties)}),
            'geometry', named_struct('type', f.geometry.type, 'coordinates', {position})))"""
    return f"coalesce({strict_expr}.features, {fallback_expr})"


def _feature_schema(properties: Mapping[str, str] | None, coordinates_type: str) -> str:
    geometry_schema = _struct_type({"type": "string", "coordinates": coordinates_type})
    return f"id string, properties {_property_type(properties)}, geometry {geometry_schema}"


def _property_type(properties: Mapping[str, str] | None) -> str:
    return _struct_type(properties) if properties else "map<string,string>"


def _struct_type(fields: Mapping[str, str]) -> str:
    return f"struct<{','.join(f'`{name}`:{data_type}' for name, data_type in fields.items())}>"
