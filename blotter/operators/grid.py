"""Bounding-box overlap joins, implemented as equi-joins on grid cells.

Each box is indexed at a grid resolution that matches its size, so it covers at most 5 by 5 cells.
A very large shape therefore neither explodes into many fine cells nor coarsens the grid for others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from blotter.functions.geometry import BBOX_COLUMNS
from blotter.functions.sql import double
from blotter.operators.joins import skew_join
from blotter.storage.scratch import materialize_with_metrics

MIN_CELL_SIZE = 2048.0
_CELL_GROWTH_FACTOR = 8
_CELLS_ACROSS = 4
_CELL = ["_size", "_column", "_row"]


@dataclass(frozen=True)
class BoxIndex:
    """Materialized rows with bounding-box columns, and the grid cell sizes used to index them."""

    rows: DataFrame
    cell_sizes: frozenset[float]

    @classmethod
    def of(cls, df: DataFrame, min_cell_size: float = MIN_CELL_SIZE) -> BoxIndex:
        """Build an index from a DataFrame with the columns `min_x, min_y, max_x, max_y`."""
        span = f"greatest(max_x - min_x, max_y - min_y) / {double(_CELLS_ACROSS * min_cell_size)}"
        cell_size = f"{double(min_cell_size)} * pow({_CELL_GROWTH_FACTOR}, ceil(log({_CELL_GROWTH_FACTOR}, greatest({span}, 1D))))"
        rows, metrics = materialize_with_metrics(
            df.selectExpr("*", f"{cell_size} AS cell_size"),
            sizes="collect_set(cell_size)",
        )
        return cls(rows, frozenset(metrics["sizes"] or [min_cell_size]))


def join_overlapping_boxes(left: BoxIndex, right: BoxIndex) -> DataFrame:
    """Return each pair of intersecting boxes once, prefixing the right box's columns with `other_`.

    A pair is matched in the coarser of its two grids and kept only in the cell containing the
    lower-left corner of the overlap, which avoids a deduplication shuffle.
    """
    sizes = _array_literal(left.cell_sizes | right.cell_sizes)
    left_cells, right_cells = (
        _explode_cells(
            side.rows.selectExpr("*", f"explode({sizes}) AS _size").filter(
                "_size >= cell_size"
            )
        )
        for side in (left, right)
    )
    right_cells = right_cells.withColumnsRenamed(
        {name: f"other_{name}" for name in (*BBOX_COLUMNS, "cell_size")}
    )
    join_condition = """_size = greatest(cell_size, other_cell_size)
        AND min_x <= other_max_x AND other_min_x <= max_x
        AND min_y <= other_max_y AND other_min_y <= max_y
        AND _column = floor(greatest(min_x, other_min_x) / _size)
        AND _row = floor(greatest(min_y, other_min_y) / _size)"""
    return skew_join(left_cells, right_cells, _CELL, join_condition).drop(
        *_CELL, "cell_size", "other_cell_size"
    )


def _explode_cells(boxes: DataFrame) -> DataFrame:
    return boxes.selectExpr(
        "*", "explode(sequence(floor(min_x / _size), floor(max_x / _size))) AS _column"
    ).selectExpr(
        "*", "explode(sequence(floor(min_y / _size), floor(max_y / _size))) AS _row"
    )


def _array_literal(sizes: frozenset[float]) -> str:
    return f"array({', '.join(map(double, sorted(sizes)))})"
