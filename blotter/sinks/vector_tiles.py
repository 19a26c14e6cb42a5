"""Encode map features as Mapbox Vector Tiles (specification 2.1).

Features are clipped and encoded in batches before the shuffle, so only compact per-tile geometry
is shuffled. Each layer is a separate tileset, so a map loads only the layers it displays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blotter.functions import geometry
from blotter.functions.sql import double
from blotter.sinks.protobuf import (
    encode_bytes_field,
    concat_by_group,
    concat_by_row,
    encode_varint_field,
    encode_varints,
    encode_zigzag,
)

# MVT geometry types and the default tile extent (coordinate units per side).
POINT, LINESTRING, POLYGON = 1, 2, 3
EXTENT = 4096

TILE_KEY_COLUMNS = ["layer", "zoom", "tile_x", "tile_y"]
_TILE_KEY_SCHEMA = "layer string, zoom int, tile_x int, tile_y int"
_ENCODED_FEATURE_SCHEMA = f"""{_TILE_KEY_SCHEMA}, kind int, labels array<struct<key:string,value:string>>,
    numbers array<struct<key:string,value:bigint>>, commands binary"""
_BUFFER = 64
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7


def encode_tiles(features: DataFrame) -> DataFrame:
    """Return `n_features`, `n_too_small` and the encoded `tile`, grouped by `TILE_KEY_COLUMNS`.

    `features` has `layer`, `zoom`, `kind` (geometry type), `labels` (string map), `numbers`
    (integer map) and `paths`: a point, a line, or one polygon's rings with the interior on the
    left, in Web Mercator coordinates normalized to [0, 1]. Geometries that become degenerate after
    quantization are counted but not encoded.
    """

    def non_null_entries(column: str, value_type: str) -> str:
        entries = f"map_entries(CAST({column} AS map<string,{value_type}>))"
        return f"filter({entries}, entry -> entry.value IS NOT NULL) AS {column}"

    def quantize(vertex: str) -> str:
        scale = f"shiftleft(1, zoom) * {double(EXTENT)}"
        return geometry.point(*(f"rint({vertex}.{axis} * {scale})" for axis in "xy"))

    paths = f"transform(paths, path -> {geometry.map_line('path', quantize)}) AS paths"
    properties = non_null_entries("labels", "string"), non_null_entries(
        "numbers", "bigint"
    )
    return (
        features.selectExpr("layer", "zoom", "kind", *properties, paths)
        .mapInArrow(_encode_geometries, _ENCODED_FEATURE_SCHEMA)
        .groupBy(*TILE_KEY_COLUMNS)
        .applyInArrow(
            _encode_tile,
            f"{_TILE_KEY_SCHEMA}, n_features int, n_too_small int, tile binary",
        )
    )


def _encode_geometries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's geometry commands for every tile in which it is visible.

    A feature that is not visible in any tile gets a single row with empty commands.
    """
    for batch in filter(len, batches):
        paths, feature_ids = (
            batch["paths"].flatten(),
            pc.list_parent_indices(batch["paths"]).to_numpy(),
        )
        points = np.stack(
            [paths.flatten().field(axis).to_numpy() for axis in "xy"], axis=1
        )
        geom_types = batch["kind"].to_numpy()[feature_ids]
        max_tile_indices = 2 ** batch["zoom"].to_numpy() - 1
        source_ids, tiles, points, path_ids = _split_into_tiles(
            points,
            pc.list_parent_indices(paths).to_numpy(),
            geom_types,
            max_tile_indices[feature_ids],
        )
        is_hole = (np.diff(feature_ids, prepend=-1) == 0)[source_ids]
        shapes, shape_ids = np.unique(
            np.c_[feature_ids[source_ids], tiles], axis=0, return_inverse=True
        )
        points = (np.rint(points) - tiles[path_ids] * EXTENT).astype(np.int64)
        points, path_ids = _drop_degenerate_paths(
            points, path_ids, geom_types[source_ids], is_hole, shape_ids
        )
        commands = _encode_commands(points, path_ids, geom_types[source_ids], shape_ids)
        commands = concat_by_group(commands, shape_ids, len(shapes))

        is_visible = pc.binary_length(commands).to_numpy() > 0
        is_first = np.diff(shapes[:, 0], prepend=-1) > 0
        keep_mask = is_visible | is_first & ~np.isin(
            shapes[:, 0], shapes[is_visible, 0]
        )
        row_indices, tile_x, tile_y = shapes[keep_mask].T.astype(np.int32)
        rows = batch.drop_columns("paths").take(row_indices)
        rows = rows.add_column(2, "tile_x", pa.array(tile_x))
        rows = rows.add_column(3, "tile_y", pa.array(tile_y))
        yield rows.append_column("commands", commands.filter(keep_mask))


def _split_into_tiles(
    points: np.ndarray,
    path_ids: np.ndarray,
    geom_types: np.ndarray,
    max_tile_indices: np.ndarray,
):
    """Bisect each path's tile range down to single tiles, clipping rings at each split.

    Returns each output path's source path ID and tile, then the vertices and their path IDs.
    """
    starts = _first_vertex_indices(path_ids)
    padding = _BUFFER * (geom_types != POINT)[:, None]
    bbox = (
        np.minimum.reduceat(points, starts) - padding,
        np.maximum.reduceat(points, starts) + padding,
    )
    low, high = (
        np.clip(corner // EXTENT, 0, max_tile_indices[:, None]).astype(np.int64)
        for corner in bbox
    )
    source_ids = np.arange(len(geom_types))
    for axis in (0, 1):
        while (needs_split := low[:, axis] < high[:, axis]).any():
            middle = (low[:, axis] + high[:, axis] + 1) // 2
            clip_buffer = np.where(
                needs_split & (geom_types[source_ids] == POLYGON), _BUFFER, np.inf
            )
            left_points, left_path_ids = _clip_rings(
                points, path_ids, axis, middle * EXTENT + clip_buffer, -1
            )
            split_mask = needs_split[path_ids]
            right_points, right_path_ids = _clip_rings(
                points[split_mask],
                path_ids[split_mask],
                axis,
                middle * EXTENT - clip_buffer,
                1,
            )
            right_low = low[needs_split]
            right_high = high[needs_split]
            right_low[:, axis], high[needs_split, axis] = (
                middle[needs_split],
                middle[needs_split] - 1,
            )
            right_path_ids = len(low) + needs_split.cumsum()[right_path_ids] - 1
            points = np.r_[left_points, right_points]
            path_ids = np.r_[left_path_ids, right_path_ids]
            low = np.r_[low, right_low]
            high = np.r_[high, right_high]
            source_ids = np.r_[source_ids, source_ids[needs_split]]
    path_order = np.lexsort([source_ids, *low.T])
    path_ids = np.argsort(path_order)[path_ids]
    vertex_order = np.argsort(path_ids, kind="stable")
    return (
        source_ids[path_order],
        low[path_order],
        points[vertex_order],
        path_ids[vertex_order],
    )


def _clip_rings(
    points: np.ndarray,
    path_ids: np.ndarray,
    axis: int,
    bounds: np.ndarray,
    inside_sign: int,
):
    """Apply one Sutherland-Hodgman step to all rings, each with its own clip boundary."""
    bound = bounds[path_ids]
    prev_indices = _previous_vertex_indices(path_ids)
    inside = inside_sign * (points[:, axis] - bound) >= 0
    crosses = inside != inside[prev_indices]
    start = points[prev_indices[crosses]]
    end = points[crosses]
    intersections = points.copy()
    fraction = (bound[crosses] - start[:, axis]) / (end[:, axis] - start[:, axis])
    intersections[crosses] = start + fraction[:, None] * (end - start)
    emit_mask = np.stack([crosses, inside], axis=1)
    return np.stack([intersections, points], axis=1)[emit_mask], np.repeat(
        path_ids, emit_mask.sum(axis=1)
    )


def _drop_degenerate_paths(
    points, path_ids, geom_types, is_hole, shape_ids
) -> tuple[np.ndarray, np.ndarray]:
    """Drop consecutive duplicate vertices, zero-length lines, zero-area rings and orphan holes."""
    prev_points = points[_previous_vertex_indices(path_ids)]
    cross = prev_points[:, 0] * points[:, 1] - points[:, 0] * prev_points[:, 1]
    has_area = (
        np.bincount(path_ids, cross, len(geom_types)) * np.where(is_hole, -1, 1) > 0
    )
    is_distinct = (points != prev_points).any(axis=1)
    starts = _first_vertex_indices(path_ids)
    is_distinct[starts] |= geom_types[path_ids[starts]] != POLYGON
    is_visible = np.select(
        [geom_types == POLYGON, geom_types == LINESTRING],
        [
            has_area & np.isin(shape_ids, shape_ids[has_area & ~is_hole]),
            np.bincount(path_ids, is_distinct, len(geom_types)) > 1,
        ],
        True,
    )
    keep_mask = is_distinct & is_visible[path_ids]
    return (
        np.where((geom_types == POLYGON)[path_ids, None], prev_points, points)[
            keep_mask
        ],
        path_ids[keep_mask],
    )


def _encode_commands(points, path_ids, geom_types, shape_ids) -> pa.Array:
    """Encode each path's geometry commands. The cursor persists across paths within a shape."""
    deltas = np.diff(points, axis=0, prepend=0)
    shape_starts = _first_vertex_indices(shape_ids[path_ids])
    deltas[shape_starts] = points[shape_starts]
    vertex_counts = np.bincount(path_ids)[path_ids]
    index_in_path = np.arange(len(points)) - np.searchsorted(path_ids, path_ids)
    commands = np.where(
        index_in_path == 0, _MOVE_TO | 1 << 3, _LINE_TO | (vertex_counts - 1) << 3
    )
    closes_ring = (index_in_path == vertex_counts - 1) & (
        geom_types[path_ids] == POLYGON
    )
    values = np.c_[
        commands, encode_zigzag(deltas), np.full(len(points), _CLOSE_PATH | 1 << 3)
    ]
    emit_mask = np.c_[index_in_path < 2, np.ones_like(deltas, bool), closes_ring]
    return concat_by_group(
        encode_varints(values[emit_mask]),
        np.repeat(path_ids, emit_mask.sum(axis=1)),
        len(geom_types),
    )


def _encode_tile(rows: pa.Table) -> pa.Table:
    """Encode a single-layer tile. Protobuf field numbers follow the MVT specification."""
    visible_rows = rows.filter(pc.not_equal(rows["commands"], b"")).sort_by("commands")
    labels, numbers, commands = (
        visible_rows[name].combine_chunks()
        for name in ("labels", "numbers", "commands")
    )
    (label_keys, label_values), (number_keys, number_values) = (
        p.flatten().flatten() for p in (labels, numbers)
    )
    keys = pa.concat_arrays([label_keys, number_keys]).dictionary_encode()
    values = [
        encode_bytes_field(1, label_values),
        encode_varint_field(6, encode_zigzag(number_values.to_numpy())),
    ]
    values = pa.concat_arrays(values).dictionary_encode()
    feature_ids = np.concatenate(
        [pc.list_parent_indices(labels), pc.list_parent_indices(numbers)]
    )
    tags = concat_by_group(
        concat_by_row(encode_varints(keys.indices), encode_varints(values.indices)),
        feature_ids,
        len(visible_rows),
    )
    geom_types = encode_varint_field(3, visible_rows["kind"])
    features = concat_by_row(
        encode_bytes_field(2, tags), geom_types, encode_bytes_field(4, commands)
    )
    fields = pa.concat_arrays(
        [
            encode_varint_field(15, [2]),
            encode_bytes_field(1, rows["layer"][:1].combine_chunks()),
            encode_bytes_field(2, features),
            encode_bytes_field(3, keys.dictionary),
            encode_bytes_field(4, values.dictionary),
            encode_varint_field(5, [EXTENT]),
        ]
    )
    return pa.table(
        {
            **{name: rows[name][:1] for name in TILE_KEY_COLUMNS},
            "n_features": np.int32([len(visible_rows)]),
            "n_too_small": np.int32([len(rows) - len(visible_rows)]),
            "tile": encode_bytes_field(
                3, concat_by_group(fields, np.zeros(len(fields)), 1)
            ),
        }
    )


def _first_vertex_indices(path_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(path_ids, prepend=-1))


def _previous_vertex_indices(path_ids: np.ndarray) -> np.ndarray:
    """Return the index of each vertex's predecessor, wrapping around within each path."""
    prev_indices = np.arange(len(path_ids)) - 1
    prev_indices[_first_vertex_indices(path_ids)] = np.flatnonzero(
        np.diff(path_ids, append=-1)
    )
    return prev_indices
