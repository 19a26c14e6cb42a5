"""Counts of prior events within a radius and lookback window of each event.

Dense clusters are counted without comparing every pair. Each day's events are sorted into vertical
strips that narrow as density increases. The part of a strip entirely inside the search circle is
totaled with prefix sums, and only events near the boundary need an individual distance check.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.functions.geometry import cell
from blotter.functions.sql import double, named_exprs
from blotter.operators.tiling import (
    PAIRS_AT_ONCE,
    TILE_SIZE,
    TileJoin,
    to_numpy_arrays,
    expand_ranges,
    tiles_between,
)

# Each task covers 4 x 4 tiles and four times the lookback window.
_GROWTH_FACTOR = 4
# Events this close to the boundary, as a fraction of the radius, always get a distance check.
_BOUNDARY_EPSILON = 1e-9


def count_recent_nearby(events: DataFrame, radius: float, days: int) -> DataFrame:
    """Count nearby events 1 to `days` days before each distinct event (`x, y`, integer `day_no`).

    `n_prior` sums their `weight` within `radius`; `days_since` is the age of the most recent.
    """
    tile_size = _GROWTH_FACTOR * TILE_SIZE
    period_days = _GROWTH_FACTOR * days
    margin = double(radius * (1 + _BOUNDARY_EPSILON))
    prior_events = (
        events.selectExpr(
            "*",
            f"{tiles_between(f'x - {margin}', f'x + {margin}', tile_size)} AS _column",
        )
        .selectExpr(
            "*", f"{tiles_between(f'y - {margin}', f'y + {margin}', tile_size)} AS _row"
        )
        .selectExpr(
            "*",
            f"{tiles_between('day_no + 1', f'day_no + {days}', period_days)} AS period",
        )
    )
    query_points = events.selectExpr(
        "x", "y", "day_no", f"{cell('day_no', period_days)} AS period"
    )
    tile_join = TileJoin(query_points, prior_events, tile_size, also=["period"])

    def count_prior_events(points: pa.Table, candidates: pa.Table):
        x, y, day = to_numpy_arrays(points, "x", "y", "day_no")
        strip_index = _StripIndex(
            *to_numpy_arrays(candidates, "x", "y", "day_no", "weight"), radius
        )
        weights_by_age = np.array(
            [strip_index.weigh(x, y, day - age) for age in range(1, days + 1)]
        )
        total = weights_by_age.sum(axis=0)
        days_since = (weights_by_age > 0).argmax(axis=0) + 1
        return np.arange(len(x)), {
            "n_prior": total,
            "days_since": pa.array(days_since, pa.int32(), mask=total == 0),
        }

    counts = tile_join.match(count_prior_events, "n_prior bigint, days_since int").drop(
        "period"
    )
    if not tile_join.shapes_are_split:
        return counts
    agg_exprs = named_exprs(n_prior="sum(n_prior)", days_since="min(days_since)")
    return counts.groupBy("x", "y", "day_no").agg(*agg_exprs)


class _StripIndex:
    """Weighted events sorted by day, strip and y."""

    def __init__(self, x, y, day, weight, radius: float):
        cells = np.stack([day, x // radius, y // radius])
        cell_counts = np.unique(cells, axis=1, return_counts=True)[1]
        density = (cell_counts**2).sum() / max(len(x), 1)
        self._radius = radius
        self._width = 2 * radius / max(math.sqrt(density), 1)
        self._lanes, strip_idx = np.unique(
            day + 1j * np.floor(x / self._width), return_inverse=True
        )
        order = np.lexsort((y, strip_idx))
        self._keys = (strip_idx + 1j * y)[order]
        self._places = (x + 1j * y)[order]
        self._weights = weight[order]
        self._before = np.concatenate([[0], np.cumsum(self._weights)])

    def weigh(self, x: np.ndarray, y: np.ndarray, day: np.ndarray) -> np.ndarray:
        """Sum the event weights within the radius of each point on its given `day`."""
        total = np.zeros(len(x), dtype=np.int64)
        batch_size = math.ceil(PAIRS_AT_ONCE * self._width / (8 * self._radius))
        for start in range(0, len(x), batch_size):
            batch = slice(start, start + batch_size)
            self._add_weights(x[batch], y[batch], day[batch], total[batch])
        return total

    def _add_weights(self, x, y, day, total: np.ndarray) -> None:
        inner_radius = self._radius * (1 - _BOUNDARY_EPSILON)
        outer_radius = self._radius * (1 + _BOUNDARY_EPSILON)
        point_idx, strip_idx = expand_ranges(
            np.searchsorted(
                self._lanes, day + 1j * np.floor((x - outer_radius) / self._width)
            ),
            np.searchsorted(
                self._lanes,
                day + 1j * np.floor((x + outer_radius) / self._width),
                "right",
            ),
        )
        dx = np.abs((self._lanes[strip_idx].imag + 0.5) * self._width - x[point_idx])
        inner_dy = np.sqrt(np.maximum(inner_radius**2 - (dx + self._width / 2) ** 2, 0))
        outer_dy = np.sqrt(
            np.maximum(outer_radius**2 - np.maximum(dx - self._width / 2, 0) ** 2, 0)
        )
        outer_start, inner_start, inner_end, outer_end = (
            np.searchsorted(self._keys, strip_idx + 1j * (y[point_idx] + dy))
            for dy in (-outer_dy, -inner_dy, inner_dy, outer_dy)
        )
        np.add.at(total, point_idx, self._before[inner_end] - self._before[inner_start])
        for pair_idx, event_idx in (
            expand_ranges(outer_start, inner_start),
            expand_ranges(inner_end, outer_end),
        ):
            in_radius = (
                np.abs(self._places[event_idx] - (x + 1j * y)[point_idx[pair_idx]])
                <= self._radius
            )
            np.add.at(
                total,
                point_idx[pair_idx[in_radius]],
                self._weights[event_idx[in_radius]],
            )
