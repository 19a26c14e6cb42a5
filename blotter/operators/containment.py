"""Strict point-in-polygon tests: points in a hole or on an edge or vertex count as outside.

Uses ray casting: a point is inside if a ray in the +x direction crosses an odd number of edges.
The orientation test uses a cross product with no division, so vertex hits are detected exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import geometry
from blotter.functions.sql import named_exprs
from blotter.operators.joins import lookup_join
from blotter.operators.tiling import (
    TILE_SIZE,
    TileJoin,
    to_numpy_arrays,
    sweep_join,
    tiles_between,
)
from blotter.storage.scratch import is_small, materialize, materialize_with_metrics

# Regions with up to this many edges (10 MB) are broadcast to every task.
MAX_BROADCAST_EDGES = 250_000
# When a polygon spans more tiles than this, tiles without points are skipped.
_LARGE_POLYGON_TILES = 8
_STRIPS_PER_TILE = 16


class AreaIndex:
    """A tiled spatial index of areas for point-in-polygon joins.

    Each tile receives only the polygon edges that a ray starting in that tile can intersect.
    """

    def __init__(self, areas: DataFrame, tile_size: float = TILE_SIZE):
        """`areas` must have a unique `feature_id`, a `layer`, a `label` and a planar `geom`."""
        overlaps_row = f"""{geometry.cell("least(e.y1, e.y2)", tile_size)} <= _row
            AND {geometry.cell("greatest(e.y1, e.y2)", tile_size)} >= _row"""
        self._tile_size = tile_size
        self._bands, metrics = materialize_with_metrics(
            areas.selectExpr(
                "feature_id", "layer", "label", "explode_outer(geom) AS polygon"
            )
            .filter("polygon IS NOT NULL")
            .selectExpr("*", *geometry.bounds("polygon[0]"))
            .selectExpr("*", f"{tiles_between('min_y', 'max_y', tile_size)} AS _row")
            .selectExpr(
                "* EXCEPT (polygon)",
                f"filter({geometry.polygon_edges('polygon')}, e -> {overlaps_row}) AS edges",
            ),
            widest="coalesce(max(greatest(max_x - min_x, max_y - min_y)), 0)",
        )
        self._sprawls = metrics["widest"] > _LARGE_POLYGON_TILES * tile_size

    def containing(self, points: DataFrame) -> DataFrame:
        """Join distinct `points` to the `feature_id` and `layer` of each area containing them.

        `n_matches` counts the point's matches in that layer, and `first_id` is their minimum id.
        """
        join = self._join(points)
        matches = join.match(
            _all_matches,
            "feature_id bigint, layer string, n_matches int, first_id bigint",
        )
        if not join.shapes_are_split:
            return matches
        matches = materialize(matches.drop("n_matches", "first_id"))
        group_cols = [*points.columns, "layer"]
        agg_exprs = named_exprs(n_matches="int(count(*))", first_id="min(feature_id)")
        return lookup_join(
            matches, matches.groupBy(*group_cols).agg(*agg_exprs), group_cols
        )

    def label(self, points: DataFrame, layers: Sequence[str]) -> DataFrame:
        """Add a column per layer to distinct `points`: the lowest-id containing area's label."""
        join = self._join(points)
        id_cols = [f"_{layer}_id" for layer in layers] if join.shapes_are_split else []

        def find_first_matches(points: pa.Table, bands: pa.Table):
            bands = bands.sort_by("feature_id")
            point_idx, band_idx = _find_containing_bands(points, bands)
            layer_codes = (
                pc.index_in(bands["layer"], pa.array(layers)).fill_null(-1).to_numpy()
            )
            first_band = np.full((len(layers) + 1, len(points)), len(bands))
            np.minimum.at(first_band, (layer_codes[band_idx], point_idx), band_idx)
            take_indices = [pa.array(idx, mask=idx == len(bands)) for idx in first_band]
            columns = {
                name: bands["label"].take(idx)
                for name, idx in zip(layers, take_indices)
            }
            columns |= {
                name: bands["feature_id"].take(idx)
                for name, idx in zip(id_cols, take_indices)
            }
            return np.arange(len(points)), columns

        added_fields = [
            *(f"{layer} string" for layer in layers),
            *(f"{name} bigint" for name in id_cols),
        ]
        labelled = join.match(find_first_matches, ", ".join(added_fields))
        if not id_cols:
            return labelled
        agg_exprs = {
            layer: f"min_by({layer}, {name})" for layer, name in zip(layers, id_cols)
        }
        return labelled.groupBy(*points.columns).agg(*named_exprs(**agg_exprs))

    def _join(self, points: DataFrame) -> TileJoin:
        tile_columns = tiles_between("min_x", "max_x", self._tile_size)
        bands = self._bands.selectExpr("*", f"{tile_columns} AS _column")
        sparse = self._sprawls or not is_small(self._bands)
        return TileJoin(points, bands, self._tile_size, sparse=sparse)


class Region:
    """A region of one or a few areas, for containment tests on every row of a large table.

    If the edges are few enough to broadcast, rows are tested map-side without a shuffle.
    Otherwise, their distinct points are joined to an `AreaIndex`.
    """

    def __init__(
        self, areas: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
    ):
        """`areas` must have a unique `feature_id` and a planar `geom`."""
        edges = (
            areas.selectExpr("feature_id", "explode(flatten(geom)) AS ring")
            .selectExpr("feature_id", f"inline({geometry.edges('ring')})")
            .limit(max_broadcast_edges + 1)
            .toArrow()
        )
        self._holds, self._index = None, None
        if edges.num_rows <= max_broadcast_edges:
            self._holds = _make_containment_udf(edges)
        else:
            self._index = AreaIndex(areas.selectExpr("*", "'' AS layer", "'' AS label"))

    def flag(self, points: DataFrame) -> DataFrame:
        """Add a boolean `inside` column based on `x, y`. It is false for null coordinates."""
        if self._holds:
            return points.withColumn("inside", self._holds("x", "y"))
        inside_points = self._places_inside(points).selectExpr(
            "x", "y", "true AS inside"
        )
        return lookup_join(points, inside_points, ["x", "y"]).fillna({"inside": False})

    def keep(self, points: DataFrame) -> DataFrame:
        """Filter to the rows whose `x, y` is inside the region."""
        if self._holds:
            return points.filter(self._holds("x", "y"))
        return lookup_join(points, self._places_inside(points), ["x", "y"], "left_semi")

    def _places_inside(self, points: DataFrame) -> DataFrame:
        distinct_points = points.select("x", "y").dropna().distinct()
        return self._index.containing(distinct_points).select("x", "y").distinct()


def _make_containment_udf(edges: pa.Table):
    """Build an Arrow UDF that tests whether any area defined by `edges` contains a point."""
    edge_coords = to_numpy_arrays(edges, *geometry.EDGE_COLUMNS)
    _, edge_to_area = np.unique(edges["feature_id"].to_numpy(), return_inverse=True)

    @F.arrow_udf("boolean")
    def contains_point(xs: pa.Array, ys: pa.Array) -> pa.Array:
        x, y = (values.to_numpy(zero_copy_only=False) for values in (xs, ys))
        valid_idx = np.flatnonzero(np.isfinite(x + y))
        point_idx, _ = _ray_cast(
            x[valid_idx],
            y[valid_idx],
            edge_coords,
            edge_to_area,
            edge_coords[0],
            np.inf,
        )
        return pa.array(np.bincount(valid_idx[point_idx], minlength=len(x)) > 0)

    return contains_point


def _all_matches(points: pa.Table, bands: pa.Table):
    bands = bands.sort_by([("layer", "ascending"), ("feature_id", "ascending")])
    point_idx, band_idx = _find_containing_bands(points, bands)
    layers, layer_codes = np.unique(bands["layer"].to_numpy(), return_inverse=True)
    _, first_idx, group_idx, counts = np.unique_all(
        point_idx * len(layers) + layer_codes[band_idx]
    )
    return point_idx, {
        "feature_id": bands["feature_id"].take(band_idx),
        "layer": bands["layer"].take(band_idx),
        "n_matches": pa.array(counts[group_idx], pa.int32()),
        "first_id": bands["feature_id"].take(band_idx[first_idx[group_idx]]),
    }


def _find_containing_bands(
    points: pa.Table, bands: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    x, y = to_numpy_arrays(points, "x", "y")
    edges = bands["edges"].combine_chunks()
    edge_to_band = pc.list_parent_indices(edges).to_numpy()
    edge_coords = [
        edges.flatten().field(name).to_numpy() for name in geometry.EDGE_COLUMNS
    ]
    strip_width = (np.ptp(x) if len(x) else 0) / _STRIPS_PER_TILE or np.inf
    return _ray_cast(
        x,
        y,
        edge_coords,
        edge_to_band,
        bands["min_x"].to_numpy()[edge_to_band],
        strip_width,
    )


def _ray_cast(
    x: np.ndarray,
    y: np.ndarray,
    edge_coords: Sequence[np.ndarray],
    edge_to_area: np.ndarray,
    min_x: np.ndarray,
    strip_width: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of points and their containing areas, in area order for each point.

    An edge only needs testing against points in its y range, back to its area's `min_x`.
    """
    x1, y1, x2, y2 = edge_coords
    n_areas = edge_to_area.max(initial=0) + 1
    search_boxes = (min_x, np.minimum(y1, y2), np.maximum(x1, x2), np.maximum(y1, y2))
    inside_keys = [np.empty(0, dtype=np.int64)]
    for edge_idx, point_idx in sweep_join(x, y, search_boxes, strip_width):
        ax = x1[edge_idx] - x[point_idx]
        bx = x2[edge_idx] - x[point_idx]
        ay = y1[edge_idx] - y[point_idx]
        by = y2[edge_idx] - y[point_idx]
        orientation = ax * by - bx * ay
        pair_keys = point_idx * n_areas + edge_to_area[edge_idx]
        crossing_keys, crossing_counts = np.unique(
            pair_keys[((ay > 0) != (by > 0)) & ((orientation > 0) == (by > ay))],
            return_counts=True,
        )
        boundary_keys = pair_keys[(orientation == 0) & (ax * bx <= 0)]
        inside_keys.append(
            crossing_keys[
                (crossing_counts % 2 == 1) & ~np.isin(crossing_keys, boundary_keys)
            ]
        )
    return np.divmod(np.concatenate(inside_keys), n_areas)
