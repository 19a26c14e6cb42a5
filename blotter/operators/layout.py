"""Partitioning and query plan helpers for expensive row-wise transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.storage.scratch import is_small


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. A large one already has enough partitions."""
    if is_small(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so later filters do not recompute `columns` (by default, all).

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    repeats costly parsing many times. It never pushes one through a generator. Rows are unchanged.
    """
    if not columns or set(columns) == set(df.columns):
        return df.selectExpr("inline(array(struct(*)))")
    barrier_expr = f"explode(array(struct({', '.join(columns)}))) AS _once"
    return df.selectExpr("*", barrier_expr).selectExpr(
        *(f"_once.{name}" if name in columns else name for name in df.columns)
    )
