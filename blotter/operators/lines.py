"""Line merging and ring simplification."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql import named_exprs
from blotter.operators.proximity import segment_distance
from blotter.operators.tiling import expand_ranges
from blotter.schemas import LINE

BOTH_ENDS = "inline(array(geom[0], element_at(geom, -1)))"

_MIN_RING_VERTICES = 4


def find_line_joints(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find points `x, y` where exactly two endpoints in a group meet, and their line ids `a, b`."""
    return (
        lines.selectExpr(*group_cols, "line_id", BOTH_ENDS)
        .groupBy(*group_cols, "x", "y")
        .agg(*named_exprs(ends="count(*)", a="min(line_id)", b="max(line_id)"))
        .filter("ends = 2")
    )


def merge_runs(lines: DataFrame, *run_keys: str) -> DataFrame:
    """Merge the lines (`geom`) of each unbranched chain or loop, regardless of their direction.

    The merged line starts at its lower endpoint, so the result is independent of row order.
    """

    @F.arrow_udf(LINE)
    def merge_lines(runs: pa.Array) -> pa.Array:
        return _chain_lines(runs)

    return lines.groupBy(*run_keys).agg(
        merge_lines(F.sort_array(F.collect_list("geom"))).alias("geom")
    )


def simplify_ring_indices(ring: str, tolerance: float) -> Column:
    """Return the vertex indices to keep when simplifying a planar ring within `tolerance`.

    The first and closing vertices and at least two others are kept, and no remaining vertex can
    be removed on its own. The ring must not be null.
    """

    @F.arrow_udf("array<int>")
    def simplify(rings: pa.Array) -> pa.Array:
        vertices = rings.flatten()
        sizes = rings.value_lengths().to_numpy()
        ring_ids = np.repeat(np.arange(len(sizes)), sizes)
        points = vertices.field("x").to_numpy() + 1j * vertices.field("y").to_numpy()
        kept_idx = _simplify_rings(points, ring_ids, tolerance)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return pa.ListArray.from_arrays(
            np.searchsorted(kept_idx, offsets),
            pa.array(kept_idx - offsets[ring_ids[kept_idx]], pa.int32()),
        )

    return simplify(F.expr(ring))


def _chain_lines(runs: pa.ListArray) -> pa.ListArray:
    """Merge each run's lines by vectorized pointer jumping. Line `i` starts at endpoint `2 * i`."""
    lines = runs.flatten()
    run_ids = np.repeat(pc.list_parent_indices(runs), 2)
    vertices = lines.flatten()
    sizes = lines.value_lengths().to_numpy()
    endpoint_offsets = np.stack(
        [np.cumsum(sizes) - sizes, np.cumsum(sizes) - 1], axis=1
    ).ravel()
    x, y = (vertices.field(axis).to_numpy()[endpoint_offsets] for axis in "xy")
    order = np.lexsort([y, x, run_ids])
    endpoints = np.arange(len(endpoint_offsets))
    joints = np.flatnonzero(~np.diff(np.stack([run_ids, x, y])[:, order]).any(axis=0))
    neighbor = np.full(len(endpoint_offsets) + 1, -1)
    neighbor[order[joints]], neighbor[order[joints + 1]] = (
        order[joints + 1],
        order[joints],
    )
    # A run starts at its lowest dangling endpoint. A loop has none, so cut it at its lowest joint.
    run_starts = np.searchsorted(run_ids, np.arange(len(runs)))
    heads = np.lexsort([y, x, neighbor[:-1] >= 0, run_ids])[run_starts]
    neighbor[neighbor[heads]] = -1
    neighbor[heads] = -1

    tails = np.where(neighbor[endpoints ^ 1] < 0, endpoints, neighbor[endpoints ^ 1])
    hops_to_tail = (tails != endpoints).astype(np.int64)
    for _ in range(len(endpoint_offsets).bit_length()):
        hops_to_tail = hops_to_tail + hops_to_tail[tails]
        tails = tails[tails]
    entry_ends = np.flatnonzero(tails == tails[heads][run_ids])
    entry_ends = entry_ends[
        np.lexsort([-hops_to_tail[entry_ends], run_ids[entry_ends]])
    ]
    line_idx, step = expand_ranges(
        (entry_ends != heads[run_ids[entry_ends]]).astype(np.int64),
        sizes[entry_ends // 2],
    )
    vertex_idx = endpoint_offsets[entry_ends[line_idx]] + np.where(
        entry_ends[line_idx] % 2, -step, step
    )
    offsets = np.searchsorted(run_ids[entry_ends[line_idx]], np.arange(len(runs) + 1))
    return pa.ListArray.from_arrays(offsets, vertices.take(vertex_idx))


def _simplify_rings(
    points: np.ndarray, ring_ids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Simplify all rings at once and return the indices of the remaining vertices.

    Passes alternate between odd and even remaining vertices until neither pass removes any.
    """
    keep_mask = np.ones(len(points), dtype=bool)
    unchanged_passes, parity = 0, 0
    while unchanged_passes < 2:
        kept_idx = np.flatnonzero(keep_mask)
        ring_position = np.arange(len(kept_idx)) - np.searchsorted(
            ring_ids[kept_idx], ring_ids[kept_idx]
        )
        candidates = 1 + np.flatnonzero(ring_position[1:-1] % 2 != parity)
        candidates = candidates[
            ring_ids[kept_idx[candidates - 1]] == ring_ids[kept_idx[candidates + 1]]
        ]
        over_tolerance = _exceeds_tolerance(
            points, kept_idx[candidates - 1], kept_idx[candidates + 1], tolerance
        )
        droppable = kept_idx[candidates[~over_tolerance]]
        drop_rings = ring_ids[droppable]
        max_drops = np.bincount(ring_ids[kept_idx]) - _MIN_RING_VERTICES
        dropped_idx = droppable[
            np.arange(len(drop_rings)) - np.searchsorted(drop_rings, drop_rings)
            < max_drops[drop_rings]
        ]
        keep_mask[dropped_idx] = False
        unchanged_passes = 0 if len(dropped_idx) else unchanged_passes + 1
        parity = 1 - parity
    return np.flatnonzero(keep_mask)


def _exceeds_tolerance(
    points: np.ndarray, start_idx: np.ndarray, end_idx: np.ndarray, tolerance: float
) -> np.ndarray:
    """Flag chords that are over `tolerance` away from any original vertex between their ends."""
    chord_idx, vertex_idx = expand_ranges(start_idx + 1, end_idx)
    start = points[start_idx[chord_idx]]
    end = points[end_idx[chord_idx]]
    over_tolerance = (
        segment_distance(points[vertex_idx] - start, end - start) > tolerance
    )
    return np.bincount(chord_idx[over_tolerance], minlength=len(start_idx)) > 0
