"""Detect space-time clusters with more shootings than the historical baseline predicts.

Implements the space-time permutation scan statistic of Kulldorff et al. (PLoS Medicine, 2005) with
square windows. A square's expected count in any period is its all-time share of the study area's
incidents in that period. This controls for purely spatial effects (a persistently violent block)
and purely temporal ones (a summer increase everywhere).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import cell
from blotter.functions.projection import STATE_PLANE
from blotter.functions.sql import double, named_exprs
from blotter.operators.ordering import number_rows
from blotter.storage.scratch import materialize, materialize_with_metrics

CELL_FT = 400
# Scan square widths, in cells. Neighboring squares overlap by half.
SQUARE_CELLS = (2, 6)
PERIOD_WEEKS = (1, 2, 4, 12)
FEWEST_INCIDENTS = 3
FALSE_DISCOVERY_RATE = 0.05
# Target number of rows per task for aggregations and sorts.
ROWS_PER_TASK = 500_000

_SQUARE = ["width", "west", "south"]
_SCAN = [*_SQUARE, "week", "weeks"]
_SQUARES_PER_CELL = 4
# Day 0 of the epoch is a Thursday; weeks start on Monday.
_MONDAY_SHIFT = 3
# Upper bound on the Poisson tail probability P(X >= observed), using Stirling's formula.
_TAIL = (
    "exp(-log_likelihood) / sqrt(2 * pi() * observed) / (1 - expected / (observed + 1))"
)


def scan_outbreaks(
    incidents: DataFrame,
    cell_ft: float = CELL_FT,
    square_cells: Sequence[int] = SQUARE_CELLS,
    period_weeks: Sequence[int] = PERIOD_WEEKS,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Find clusters of incidents (`x, y, day`) that are significant at `false_discovery_rate`.

    `local_p_value` is adjusted for every period and square tested at a cluster's location, and
    `p_value` for all locations as well. Both are Bonferroni bounds, so no Monte Carlo permutations
    are needed. Clusters are selected by the Benjamini-Hochberg procedure over all those tests, so
    the expected proportion of false positives does not grow with the study area. No two clusters
    overlap in both space and time.
    """
    fdr = double(false_discovery_rate)
    week = f"int({cell(f'unix_date(day) + {_MONDAY_SHIFT}', 7)})"
    cell_keys = named_exprs(col=cell("x", cell_ft), row=cell("y", cell_ft), week=week)
    counts, metrics = materialize_with_metrics(
        incidents.groupBy(*cell_keys).agg(*named_exprs(n="count(*)")),
        rows="count(*)",
        incidents="coalesce(sum(n), 1)",
        weeks="size(collect_set(week))",
    )
    n_periods = double(metrics["weeks"] * len(period_weeks))
    n_local_squares = _SQUARES_PER_CELL * len(square_cells)
    candidates = (
        _count_scan_windows(
            counts, metrics["rows"] * n_local_squares, square_cells, period_weeks
        )
        .selectExpr(
            *_SCAN, "observed", f"ever / {metrics['incidents']} * anywhere AS expected"
        )
        .filter(f"observed >= {FEWEST_INCIDENTS} AND observed > expected")
        .selectExpr(
            "*", "observed * (ln(observed / expected) - 1) + expected AS log_likelihood"
        )
        .selectExpr("*", f"{n_periods} * {n_local_squares} * {_TAIL} AS local_p_value")
        .filter(f"local_p_value <= {fdr}")
    )
    occupied_cells = _repartition_by_row_count(
        counts.select("col", "row"), metrics["rows"], "col", "row"
    ).distinct()
    squares = _explode_squares(occupied_cells, square_cells).select(*_SQUARE)
    squares = _repartition_by_row_count(
        squares, metrics["rows"] * n_local_squares, *_SQUARE
    )
    center = (
        f"(({side} + width / 2) * {double(cell_ft)})" for side in ("west", "south")
    )
    lon, lat = STATE_PLANE.inverse(*center)
    global_p_value = f"local_p_value * {squares.distinct().count()} / {n_local_squares}"
    ranked = number_rows(
        materialize(_select_local_maxima(candidates)), ["local_p_value", *_SCAN]
    )
    significant = ranked.filter(f"{global_p_value} <= {fdr} * (position + 1)")
    return ranked.filter(
        F.col("position") <= significant.selectExpr("max(position)").scalar()
    ).selectExpr(
        f"{lon} AS lon",
        f"{lat} AS lat",
        f"width * {double(cell_ft)} AS width_ft",
        f"date_from_unix_date((week - weeks + 1) * 7 - {_MONDAY_SHIFT}) AS first_day",
        f"date_from_unix_date(week * 7 + 6 - {_MONDAY_SHIFT}) AS last_day",
        "observed",
        "expected",
        "observed / expected AS relative_risk",
        "log_likelihood",
        "local_p_value",
        f"least({global_p_value}, 1D) AS p_value",
    )


def _repartition_by_row_count(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, using `rows` (an upper bound on the row count) to limit task size.

    Spark would size partitions by shuffle bytes, but these rows of small integers take many times
    more memory once they are grouped and sorted.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(rows / ROWS_PER_TASK)), *keys)


def _explode_squares(cells: DataFrame, square_cells: Sequence[int]) -> DataFrame:
    def explode_origins(axis: str) -> str:
        start = f"{axis} - pmod({axis}, width div 2)"
        return f"explode(array({start}, {start} - width div 2))"

    return (
        cells.selectExpr(
            "*", f"explode(array({', '.join(map(str, square_cells))})) AS width"
        )
        .selectExpr("*", f"{explode_origins('col')} AS west")
        .selectExpr("*", f"{explode_origins('row')} AS south")
    )


def _count_scan_windows(
    counts: DataFrame,
    rows: int,
    square_cells: Sequence[int],
    period_weeks: Sequence[int],
) -> DataFrame:
    """Count incidents per square for each period that ends in a week with an incident there.

    `observed` is the square's count for the period, `ever` its all-time count, and `anywhere` the
    study area's count for the period. Window partitions and the broadcast table have one row per
    week, so the date range bounds their size. `rows` is the row count of `counts` after exploding
    each cell into its covering squares.
    """
    per_square = f"PARTITION BY {', '.join(_SQUARE)}"
    rolling_sums = (
        f"sum(n) OVER ({per_square} ORDER BY week RANGE {weeks - 1} PRECEDING) AS here_{weeks}"
        for weeks in period_weeks
    )
    total_exprs = {
        f"all_{weeks}": f"sum(IF(later < {weeks}, n, 0))" for weeks in period_weeks
    }
    global_totals = (
        counts.groupBy("week")
        .agg(*named_exprs(n="sum(n)"))
        .selectExpr("*", f"explode(sequence(0, {max(period_weeks) - 1})) AS later")
        .groupBy(*named_exprs(week="week + later"))
        .agg(*named_exprs(**total_exprs))
    )
    stack_args = ", ".join(
        f"{weeks}, here_{weeks}, all_{weeks}" for weeks in period_weeks
    )
    return (
        _repartition_by_row_count(
            _explode_squares(counts, square_cells), rows, *_SQUARE
        )
        .groupBy(*_SQUARE, "week")
        .agg(*named_exprs(n="sum(n)"))
        .selectExpr("*", f"sum(n) OVER ({per_square}) AS ever", *rolling_sums)
        .join(F.broadcast(global_totals), "week")
        .selectExpr(
            "*",
            f"stack({len(period_weeks)}, {stack_args}) AS (weeks, observed, anywhere)",
        )
    )


def _select_local_maxima(candidates: DataFrame) -> DataFrame:
    """Keep the scan windows that rank highest in every cell and week they cover.

    Few candidates can share a cell and week, so window partitions stay small.
    """
    rank_key = f"struct(log_likelihood, -width, -weeks, {', '.join(_SCAN)})"
    is_maximum = f"{rank_key} = max({rank_key}) OVER (PARTITION BY col, row, during)"
    candidates, metrics = materialize_with_metrics(
        candidates, covered="coalesce(sum(width * width * weeks), 0)"
    )
    covered_cells = (
        candidates.selectExpr("*", "explode(sequence(west, west + width - 1)) AS col")
        .selectExpr("*", "explode(sequence(south, south + width - 1)) AS row")
        .selectExpr("*", "explode(sequence(week - weeks + 1, week)) AS during")
    )
    return (
        _repartition_by_row_count(
            covered_cells, metrics["covered"], "col", "row", "during"
        )
        .selectExpr("*", f"{is_maximum} AS wins")
        .groupBy(*candidates.columns)
        .agg(*named_exprs(wins="bool_and(wins)"))
        .filter("wins")
    )
