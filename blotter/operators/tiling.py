"""Grid partitioning shared by the spatial joins: points and shapes are cogrouped by square tile.

Spark shuffles each point to its tile and each shape to the tiles that it overlaps, and a task then
matches one tile's points to its shapes with vectorized operations. Candidate pairs are never
shuffled. A tile that is skewed on either side is salted like any other hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.functions.geometry import cell
from blotter.operators.joins import RIGHT_SALT, salt_both_sides
from blotter.storage.scratch import materialize

# About three miles: in a city, roughly ten thousand distinct locations and as many edges.
TILE_SIZE = 16_384.0
TILE = ["_column", "_row"]
PAIRS_AT_ONCE = 1 << 19


class TileJoin:
    """A spatial join of points (non-null `x, y`) and shapes (with the `TILE` columns) by tile.

    Large inputs are read twice, first to sample them, so they should be cheap to compute.
    """

    def __init__(
        self,
        points: DataFrame,
        shapes: DataFrame,
        tile_size: float,
        also: Sequence[str] = (),
        sparse: bool = False,
    ):
        """Assign points to tiles and salt skewed keys. `also` lists additional join keys.

        Set `sparse` if the points may cover few of the shapes' tiles, as in a micro-batch. Shapes
        in tiles without a point are then dropped before the shuffle.
        """
        self._columns = points.dtypes
        tiled_points = points.selectExpr("*", *tile_of("x", "y", tile_size))
        if sparse:
            shapes = shapes.join(
                materialize(tiled_points.select(*TILE).distinct()), TILE, "left_semi"
            )
        self._points, self._shapes, self._keys = salt_both_sides(
            tiled_points, shapes, [*TILE, *also]
        )

    @property
    def shapes_are_split(self) -> bool:
        """Whether salting splits some tiles' shapes, so that partial results need merging."""
        return RIGHT_SALT in self._keys

    def match(self, match_fn: Callable, added_schema: str) -> DataFrame:
        """Run `match_fn(points, shapes)` on every tile.

        `match_fn` returns the indices of the points to emit, which may repeat, and a dictionary
        of their values for the columns in `added_schema`.
        """
        names = [name for name, _ in self._columns]

        def match_tile(points: pa.Table, shapes: pa.Table) -> pa.Table:
            point_idx, added_columns = match_fn(points, shapes)
            matched_points = points.select(names).take(point_idx)
            return pa.table(
                {**dict(zip(names, matched_points.columns)), **added_columns}
            )

        schema = ", ".join(
            [*(f"`{name}` {dtype}" for name, dtype in self._columns), added_schema]
        )
        # Spark prunes one side's columns if both come from the same table; aliases disambiguate them.
        shapes = self._shapes.selectExpr(
            *(f"{name} AS {name}" for name in self._shapes.columns)
        )
        groups = self._points.groupBy(*self._keys).cogroup(shapes.groupBy(*self._keys))
        return groups.applyInArrow(match_tile, schema)


def tile_of(x: str, y: str, size: float) -> list[str]:
    """Return SQL expressions for the `TILE` columns of a point."""
    return [f"{cell(x, size)} AS _column", f"{cell(y, size)} AS _row"]


def tiles_between(low: str, high: str, size: float) -> str:
    """Return SQL that explodes a coordinate range into the tile columns or rows that it overlaps."""
    return f"explode(sequence({cell(low, size)}, {cell(high, size)}))"


def to_numpy_arrays(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns of an Arrow table to NumPy arrays."""
    return [table[name].to_numpy() for name in names]


def sweep_join(
    x: np.ndarray, y: np.ndarray, boxes: tuple[np.ndarray, ...], strip_width: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate (box, point) index pairs for the points in each box's y range and x strips.

    Points are sorted by strip and y, so a box's candidates are found by binary search. Pairs are
    yielded in batches of bounded size, and all pairs for a point are in the same batch.
    """
    min_x, min_y, max_x, max_y = boxes
    point_strips = np.floor(x / strip_width)
    order = np.lexsort((y, point_strips))
    keys = (point_strips + 1j * y)[order]
    strips = np.unique(point_strips)
    box_idx, strip_idx = expand_ranges(
        np.searchsorted(strips, np.floor(min_x / strip_width)),
        np.searchsorted(strips, np.floor(max_x / strip_width), side="right"),
    )
    start = np.searchsorted(keys, strips[strip_idx] + 1j * min_y[box_idx])
    stop = np.searchsorted(keys, strips[strip_idx] + 1j * max_y[box_idx], side="right")
    start_counts, stop_counts = (
        np.bincount(bounds, minlength=len(x) + 1) for bounds in (start, stop)
    )
    cumulative_pairs = np.cumsum(np.cumsum(start_counts - stop_counts))
    batch_starts = np.searchsorted(
        cumulative_pairs, np.arange(0, cumulative_pairs[-1], PAIRS_AT_ONCE)
    )
    for low, high in pairwise(np.unique([*batch_starts, len(x)])):
        range_idx, sorted_idx = expand_ranges(
            np.clip(start, low, high), np.clip(stop, low, high)
        )
        yield box_idx[range_idx], order[sorted_idx]


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges `[start, stop)`, returning each value's range index and the values."""
    sizes = stop - start
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (stop - np.cumsum(sizes))[range_idx]
