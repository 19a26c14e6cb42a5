"""Conversions between Python values, SQL expression strings and columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument: `df.agg(*named_exprs(n="count(*)"))`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Return a full-precision SQL double literal; a bare `0.5` would be parsed as a decimal."""
    return f"({float(value)!r}D)"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an `IN` predicate that checks a string expression against `values`."""
    return f"{expression} IN ({', '.join(map(text, values))})"
