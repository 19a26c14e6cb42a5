"""Tests for map output, using a minimal decoder to verify vector tiles."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest
from blotter.schemas import LINE
from blotter.sinks.vector_tiles import EXTENT, LINESTRING, POINT, POLYGON, encode_tiles
from tests.builders import make_df, make_square

FEATURE_SCHEMA = f"""layer string, zoom int, kind int, labels map<string,string>,
    numbers map<string,bigint>, paths array<{LINE}>"""


def decode_varints(stream):
    value = shift = 0
    for byte in stream:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield value
            value = shift = 0


def decode_message(data: bytes) -> dict:
    fields, stream = defaultdict(list), iter(data)
    varints = decode_varints(stream)
    for key, value in zip(varints, varints):
        fields[key >> 3].append(
            bytes(next(stream) for _ in range(value)) if key & 7 else value
        )
    return fields


def decode_zigzag(number: int) -> int:
    return (number >> 1) ^ -(number & 1)


def decode(tile: bytes) -> list[tuple[dict, list]]:
    """Return the properties and paths of each feature in a single-layer tile."""
    layer = decode_message(decode_message(tile)[3][0])
    assert (layer[15], layer[5]) == ([2], [EXTENT])
    values = [
        v[1][0].decode() if v[1] else decode_zigzag(v[6][0])
        for v in map(decode_message, layer[4])
    ]
    features = []
    for feature in map(decode_message, layer[2]):
        tags, geometry = decode_varints(feature[2][0]), decode_varints(feature[4][0])
        paths, x, y = [], 0, 0
        for command in geometry:
            paths += [[]] * (command & 7 == 1)
            for _ in range(0 if command & 7 == 7 else command >> 3):
                x = x + decode_zigzag(next(geometry))
                y = y + decode_zigzag(next(geometry))
                paths[-1].append((x, y))
        features.append(
            ({layer[3][key].decode(): values[v] for key, v in zip(tags, tags)}, paths)
        )
    return features


def test_polygons_are_clipped_to_each_tile(spark):
    rings = [make_square(0.5, 0.5, 0.25), make_square(0.375, 0.375, 0.0625)[::-1]]
    features_df = make_df(
        spark,
        FEATURE_SCHEMA,
        [("a", 1, POLYGON, {"name": "é", "no": None}, {"n": -3}, rings)],
    )
    tiles = {
        (row.tile_x, row.tile_y): decode(row.tile)
        for row in encode_tiles(features_df).collect()
    }
    assert len(tiles) == 4
    ((properties, (exterior, hole)),) = tiles[0, 0]
    assert properties == {"name": "é", "n": -3}
    assert set(exterior) == {(2048, 2048), (4160, 2048), (4160, 4160), (2048, 4160)}
    assert hole == [(2560, 2560), (2560, 3584), (3584, 3584), (3584, 2560)]
    assert len(tiles[1, 1][0][1]) == 1


def test_dense_tile_is_encoded_without_splitting_or_dropping_features(spark):
    points = [
        ("a", 0, POINT, {}, {"n": n}, [[(n % 99 / EXTENT, 0.5)]])
        for n in range(101_000)
    ]
    (tile,) = encode_tiles(make_df(spark, FEATURE_SCHEMA, points)).collect()
    decoded_paths = {tags["n"]: paths for tags, paths in decode(tile.tile)}
    assert decoded_paths == {n: [[(n % 99, 2048)]] for n in range(101_000)}


def test_detailed_polygon_is_clipped_per_tile_and_tiny_shapes_are_counted(spark):
    angles = (2 * math.pi * n / 20_000 for n in range(20_001))
    circle = [
        (0.5 + 0.4 * math.cos(angle), 0.5 + 0.4 * math.sin(angle)) for angle in angles
    ]
    tiny_shapes = [
        (POLYGON, make_square(0.5, 0.5, 1e-7)),
        (LINESTRING, [(0.01, 0.01)] * 2),
    ]
    shapes = [(POLYGON, circle), *tiny_shapes]
    rows = [("a", 4, geometry_type, {}, {}, [path]) for geometry_type, path in shapes]
    tiles = encode_tiles(make_df(spark, FEATURE_SCHEMA, rows)).collect()
    rings = {
        (t.tile_x, t.tile_y): decode(t.tile)[0][1][0] for t in tiles if t.n_features
    }
    assert sum(tile.n_too_small for tile in tiles) == 2
    assert 20_000 < sum(map(len, rings.values())) < 23_000
    assert set(rings[8, 8]) == {(x, y) for x in (-64, 4160) for y in (-64, 4160)}
    assert (1, 8) in rings and (1, 1) not in rings
