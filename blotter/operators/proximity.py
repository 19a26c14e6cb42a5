"""Distance joins from points to lines: all lines within a radius, and the exact nearest line."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextvars import copy_context
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.functions import geometry
from blotter.functions.geometry import DISTANCE_TO_BBOX, DISTANCE_TO_EDGE, EDGE_COLUMNS
from blotter.functions.sql import double, named_exprs
from blotter.operators.joins import skew_join, lookup_join
from blotter.operators.tiling import (
    TILE,
    TILE_SIZE,
    TileJoin,
    to_numpy_arrays,
    sweep_join,
    tile_of,
    tiles_between,
)
from blotter.storage.scratch import is_small, materialize, materialize_with_metrics

# Distances within this tolerance are treated as equal.
TIE = 1e-6
# Up to this many unmatched points, the pyramid search uses fewer levels with a higher fan-out.
FEW_STRAYS = 2_000
# Expanding search radii within a tile, as fractions of its size; the last is the tile's margin.
_SEARCHES = (1 / 160, 1 / 40, 1 / 10)


class LineIndex:
    """A spatial index of materialized line edges for distance joins."""

    def __init__(self, lines: DataFrame, line_id: str, tile_size: float = TILE_SIZE):
        """`lines` has a planar `geom`; several rows may be parts of the same bigint `line_id`."""
        self._id, self._tile_size = line_id, tile_size
        self._found = f"{line_id} bigint, distance double"
        self._pyramids: dict[int, list[DataFrame]] = {}
        # Data materialized later must live as long as the edges, so it shares their scratch scope.
        self._scope = copy_context()
        self._edges, self._extent = materialize_with_metrics(
            lines.selectExpr(f"{line_id} AS line", f"inline({geometry.edges('geom')})"),
            min_x="min(x1)",
            min_y="min(y1)",
            span="greatest(max(x1) - min(x1), max(y1) - min(y1))",
        )

    def within(self, points: DataFrame, radius: float) -> DataFrame:
        """Join distinct `points` to the id and `distance` of every line closer than `radius`."""
        line_id = self._id
        tile_join = self._join(points, radius)

        def find_nearby_lines(tile_points: pa.Table, edges: pa.Table):
            x, y = to_numpy_arrays(tile_points, "x", "y")
            point_idx, line_ids, distance = _gather(_near_lines(x, y, edges, radius))
            return point_idx, {line_id: line_ids, "distance": distance}

        pairs = tile_join.match(find_nearby_lines, self._found)
        return (
            self._per_line(pairs, points.columns)
            if tile_join.shapes_are_split
            else pairs
        )

    def nearest(self, points: DataFrame, only: str = "true") -> DataFrame:
        """Add the id and `distance` of the nearest line, at any distance, to distinct `points`.

        Ties are broken by lowest id. Both are null if there is no line or the row fails the `only`
        predicate. Nearly all points are matched within their tile's margin; the rest fall back to
        searching a pyramid of bounding boxes.
        """
        line_id = self._id
        radii = [fraction * self._tile_size for fraction in _SEARCHES]
        tile_join = self._join(points, radii[-1])
        keep_ties = tile_join.shapes_are_split

        def find_nearest_lines(tile_points: pa.Table, edges: pa.Table):
            x, y = to_numpy_arrays(tile_points, "x", "y")
            point_idx, line_ids, distance = _gather(
                _expanding_radius_search(x, y, edges, radii, keep_ties)
            )
            unmatched_mask = np.isinf(distance)
            return point_idx, {
                line_id: pa.array(line_ids, mask=unmatched_mask),
                "distance": pa.array(distance, mask=unmatched_mask),
            }

        tile_matches = tile_join.match(find_nearest_lines, self._found)
        if keep_ties:
            tile_matches = self._closest(
                self._per_line(tile_matches, points.columns), points.columns
            )
        result_exprs = (
            f"IF({only}, {name}, NULL) AS {name}" for name in (line_id, "distance")
        )
        is_unmatched = f"({only}) IS TRUE AND distance IS NULL"
        tile_matches, metrics = materialize_with_metrics(
            tile_matches.selectExpr(*points.columns, *result_exprs),
            compact=True,
            strays=f"count_if({is_unmatched})",
        )
        if not metrics["strays"] or self._extent["span"] is None:
            return tile_matches
        unmatched = tile_matches.filter(is_unmatched).drop(line_id, "distance")
        fallback_matches = self._search_pyramid(
            unmatched.select("x", "y"), metrics["strays"] <= FEW_STRAYS
        )
        return tile_matches.filter(f"NOT ({is_unmatched})").unionByName(
            unmatched.join(fallback_matches, ["x", "y"])
        )

    def _join(self, points: DataFrame, margin: float) -> TileJoin:
        """Build a tile join, assigning each edge to the tiles within `margin`, column by column.

        A long diagonal edge therefore covers a strip of tiles, not its whole bounding box.
        """
        size, pad = self._tile_size, double(margin + TIE)

        def explode_tiles(a: str, b: str) -> str:
            return tiles_between(
                f"least({a}, {b}) - {pad}", f"greatest({a}, {b}) + {pad}", size
            )

        def interpolate_y(x: str, if_vertical: str) -> str:
            fraction = geometry.clamp(f"try_divide({x} - x1, x2 - x1)")
            return f"IF(x1 = x2, {if_vertical}, y1 + (y2 - y1) * {fraction})"

        tiled_edges = (
            self._edges.selectExpr("*", f"{explode_tiles('x1', 'x2')} AS _column")
            .selectExpr(
                "*",
                f"{interpolate_y(f'_column * {double(size)} - {pad}', 'y1')} AS entering",
                f"{interpolate_y(f'(_column + 1) * {double(size)} + {pad}', 'y2')} AS leaving",
            )
            .selectExpr(
                "line",
                *EDGE_COLUMNS,
                "_column",
                f"{explode_tiles('entering', 'leaving')} AS _row",
            )
        )
        return TileJoin(points, tiled_edges, size, sparse=not is_small(self._edges))

    def _search_pyramid(self, points: DataFrame, has_few_points: bool) -> DataFrame:
        """Find nearest lines by branch and bound over a grid pyramid, with one join per level.

        Each cell stores the bounding box of its edges and one of their vertices. A cell is pruned
        when its box is farther from the point than a vertex already seen, so even a very distant
        point is compared only with the edges on the side that faces it.
        """
        bits, leaf_size = (
            (4, self._tile_size / 4) if has_few_points else (2, self._tile_size / 16)
        )
        if bits not in self._pyramids:
            self._pyramids[bits] = self._scope.copy().run(
                self._build_pyramid, bits, leaf_size
            )
        edges, *pyramid = self._pyramids[bits]

        top_level_expr = f"explode(sequence(0L, {(1 << bits) - 1}L))"
        candidates = (
            points.selectExpr(
                "*", "double('inf') AS bound", f"{top_level_expr} AS _column"
            )
            .selectExpr("*", f"{top_level_expr} AS _row")
            .join(pyramid.pop(), TILE)
        )
        while pyramid:
            parents = materialize(_prune(candidates)).toDF(
                "x", "y", "bound", "over", "up"
            )
            children = pyramid.pop().selectExpr(
                "*",
                f"shiftright(_column, {bits}) AS over",
                f"shiftright(_row, {bits}) AS up",
            )
            bound_condition = _within_bound(DISTANCE_TO_BBOX)
            candidates = lookup_join(
                parents, children, ["over", "up"], "inner", bound_condition
            )
        pairs = skew_join(
            materialize(_prune(candidates)),
            edges,
            TILE,
            _within_bound(DISTANCE_TO_EDGE),
        ).selectExpr("x", "y", f"line AS {self._id}", f"{DISTANCE_TO_EDGE} AS distance")
        return materialize(self._closest(self._per_line(pairs, ["x", "y"]), ["x", "y"]))

    def _build_pyramid(self, bits: int, leaf_size: float) -> list[DataFrame]:
        """Return the edges keyed by leaf cell, then each coarser level, materialized for reuse."""
        num_levels = math.ceil(
            int(self._extent["span"] / leaf_size).bit_length() / bits
        )
        x_offset, y_offset = (
            f"{axis}1 - {double(self._extent[f'min_{axis}'])}" for axis in "xy"
        )
        edges = self._lowest_copies.selectExpr(
            "*", *tile_of(x_offset, y_offset, leaf_size)
        )
        pyramid = [
            materialize(_squares(edges.selectExpr("*", *geometry.EDGE_BBOX_EXPRS), 0))
        ]
        while len(pyramid) < num_levels:
            pyramid.append(materialize(_squares(pyramid[-1], bits)))
        return [edges, *pyramid]

    @cached_property
    def _lowest_copies(self) -> DataFrame:
        return materialize(
            self._edges.groupBy(*EDGE_COLUMNS).agg(*named_exprs(line="min(line)"))
        )

    def _per_line(self, pairs: DataFrame, point_cols: Sequence[str]) -> DataFrame:
        return pairs.groupBy(*point_cols, self._id).agg(
            *named_exprs(distance="min(distance)")
        )

    def _closest(self, pairs: DataFrame, point_cols: Sequence[str]) -> DataFrame:
        tied_id = f"IF(distance <= least + {double(TIE)}, {self._id}, NULL)"
        return (
            pairs.selectExpr("*", "min(distance) OVER (PARTITION BY x, y) AS least")
            .groupBy(*point_cols)
            .agg(
                *named_exprs(
                    **{self._id: f"min({tied_id})"},
                    distance=f"min_by(distance, {tied_id})",
                )
            )
        )


def _within_bound(distance: str) -> str:
    return f"{distance} <= bound + {double(2 * TIE)}"


def _squares(boxes: DataFrame, bits: int) -> DataFrame:
    """Aggregate boxes into grid cells `2 ** bits` times as wide, each with one vertex `x1, y1`."""
    by_parent = boxes.groupBy(
        *named_exprs(**{axis: f"shiftright({axis}, {bits})" for axis in TILE})
    )
    return by_parent.agg(
        *named_exprs(**geometry.bounds_aggregates(), x1="min(x1)", y1="min_by(y1, x1)")
    )


def _prune(candidates: DataFrame) -> DataFrame:
    bound = f"min(least({geometry.norm('x - x1', 'y - y1')}, bound)) OVER (PARTITION BY x, y)"
    return (
        candidates.selectExpr(
            "x", "y", f"{bound} AS bound", *TILE, f"{DISTANCE_TO_BBOX} AS gap"
        )
        .filter(_within_bound("gap"))
        .drop("gap")
    )


def _near_lines(
    x: np.ndarray, y: np.ndarray, edges: pa.Table, radius: float
) -> Iterator[tuple]:
    """Yield (point index, line id, distance) batches under `radius`, sorted by point and line."""
    line_ids, x1, y1, x2, y2 = to_numpy_arrays(edges, "line", *EDGE_COLUMNS)
    (min_x, max_x), (min_y, max_y) = np.sort([x1, x2], axis=0), np.sort(
        [y1, y2], axis=0
    )
    search_boxes = (min_x - radius, min_y - radius, max_x + radius, max_y + radius)
    points = x + 1j * y
    edge_starts = x1 + 1j * y1
    edge_vectors = (x2 - x1) + 1j * (y2 - y1)
    for edge_idx, point_idx in sweep_join(x, y, search_boxes, 2 * radius):
        distance = segment_distance(
            points[point_idx] - edge_starts[edge_idx], edge_vectors[edge_idx]
        )
        matches = np.flatnonzero(distance < radius)
        matches = matches[
            np.lexsort(
                (distance[matches], line_ids[edge_idx[matches]], point_idx[matches])
            )
        ]
        matches = matches[
            _starts(point_idx[matches]) | _starts(line_ids[edge_idx[matches]])
        ]
        yield point_idx[matches], line_ids[edge_idx[matches]], distance[matches]


def _expanding_radius_search(
    x: np.ndarray,
    y: np.ndarray,
    edges: pa.Table,
    radii: Sequence[float],
    keep_ties: bool,
) -> Iterator[tuple]:
    """Yield each point's nearest line, or all ties. Unmatched points get an infinite distance."""
    unique_edges = edges.group_by(list(EDGE_COLUMNS), use_threads=False).aggregate(
        [("line", "min")]
    )
    edges = unique_edges.rename_columns({"line_min": "line"})
    pending = np.arange(len(x))
    for radius in radii:
        min_distance = np.full(len(pending), np.inf)
        for point_idx, line_ids, distance in _near_lines(
            x[pending], y[pending], edges, radius
        ):
            np.minimum.at(min_distance, point_idx, distance)
            tie_limit = min_distance[point_idx] + TIE
            nearest = np.flatnonzero((distance <= tie_limit) & (tie_limit < radius))
            nearest = nearest if keep_ties else nearest[_starts(point_idx[nearest])]
            yield pending[point_idx[nearest]], line_ids[nearest], distance[nearest]
        pending = pending[min_distance + TIE >= radius]
    yield pending, np.zeros_like(pending), np.full(len(pending), np.inf)


def segment_distance(offset: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Return point-to-segment distances. Both inputs are complex vectors from the segment start."""
    projection = np.divide(
        offset, segment, out=np.zeros_like(offset), where=segment != 0
    ).real
    return np.abs(offset - np.clip(projection, 0, 1) * segment)


def _starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def _gather(batches: Iterator[tuple]) -> list[np.ndarray]:
    empty_batch = (
        np.empty(0, dtype=np.int64),
        np.empty(0, dtype=np.int64),
        np.empty(0),
    )
    return [np.concatenate(column) for column in zip(empty_batch, *batches)]
