"""Row ordering operators that avoid window functions over unbounded groups.

A window function processes each group in a single task. These operators use range partitioning
instead, so a group, or the whole table, can span as many tasks as it needs. Sort keys are column
names, optionally followed by ` DESC`, and should uniquely identify a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql import named_exprs
from blotter.operators.joins import lookup_join
from blotter.storage.scratch import is_small, materialize, materialize_with_metrics

ROWS_PER_STRETCH = 50_000
# `monotonically_increasing_id` stores the partition id above this many bits of row number.
_ROW_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by the `order` expressions, using map-side aggregation."""
    return _pick_per_key(df, keys, order, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by the `order` expressions. Nulls sort first."""
    return _pick_per_key(df, keys, order, "max_by")


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a zero-based row number, globally or per group of non-null `within` keys."""
    if not within:
        return _number_rows_globally(df, order, name)[0]
    if is_small(df):
        return df.selectExpr(
            "*", f"row_number() {_over_clause(within, order)} - 1L AS {name}"
        )
    numbered, _ = _number_rows_globally(df, [*within, *order], name)
    group_offsets = numbered.groupBy(*within).agg(*named_exprs(_start=f"min({name})"))
    columns = [f"`{column}`" for column in df.columns]
    return lookup_join(numbered, group_offsets, within).selectExpr(
        *columns, f"{name} - _start AS {name}"
    )


def number_presorted_rows(
    df: DataFrame, order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Materialize the rows and add a zero-based row number without shuffling them.

    Rows with equal, non-null `order` keys must already be contiguous within one partition, like
    the lines of a file split. Only one row per such run is sorted.
    """
    keys = [key.removesuffix(" DESC") for key in order]
    indexed = materialize(
        df.withColumn("_serial", F.monotonically_increasing_id()), compact=True
    )
    runs = indexed.groupBy(*keys).agg(
        *named_exprs(_first="min(_serial)", _rows="count(*)")
    )
    offset_expr = (
        f"sum(_rows) OVER (ORDER BY {', '.join(order)}) - _rows - _first AS _shift"
    )
    return indexed.join(
        F.broadcast(materialize(runs.selectExpr(*keys, offset_expr))), keys
    ).selectExpr(
        *(f"`{column}`" for column in df.columns), f"_serial + _shift AS {name}"
    )


def join_and_sort(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join and sort by `key` in a single shuffle. Both tables must have every key exactly once."""
    packed_left, packed_right = (
        df.selectExpr(key, f"struct(* EXCEPT ({key})) AS {name}")
        for df, name in ((left, "_left"), (right, "_right"))
    )
    return (
        packed_left.unionByName(packed_right, allowMissingColumns=True)
        .repartitionByRange(key)
        .groupBy(key)
        .agg(*named_exprs(_left="first(_left, true)", _right="first(_right, true)"))
        .sortWithinPartitions(key)
        .select(key, "_left.*", "_right.*")
    )


def with_lag_columns(
    df: DataFrame, within: Sequence[str], order: Sequence[str], **lag_cols: str
) -> DataFrame:
    """Add columns with values from the previous row in the same group, like `lag`."""

    def build_lag_exprs(window: str) -> list[str]:
        return [
            f"lag({column}) {window} AS {name}" for name, column in lag_cols.items()
        ]

    if is_small(df):
        return df.selectExpr("*", *build_lag_exprs(_over_clause(within, order)))
    # Split the sorted table into chunks and copy each chunk's last row to the start of the next.
    current_chunk = f"_row div {ROWS_PER_STRETCH}"
    next_row_chunk = f"(_row + 1) div {ROWS_PER_STRETCH}"
    return (
        number_rows(df, [*within, *order], name="_row")
        .selectExpr(
            "*", f"explode(sequence({current_chunk}, {next_row_chunk})) AS _stretch"
        )
        .selectExpr(
            "*", *build_lag_exprs(_over_clause(["_stretch", *within], ["_row"]))
        )
        .filter(f"_stretch = {current_chunk}")
        .drop("_row", "_stretch")
    )


def assign_balanced_chunks(
    df: DataFrame, order: Sequence[str], chunks: int
) -> DataFrame:
    """Add `position` and `chunk`: consecutive ranges whose sizes differ by at most one.

    The larger chunks come first, as with `ntile`.
    """
    if chunks < 1:
        raise ValueError("There must be at least one chunk.")
    numbered, row_count = _number_rows_globally(df, order, "position")
    base_size, remainder = divmod(row_count, chunks)
    chunk_expr = f"""IF(position < {remainder * (base_size + 1)}L,
        position div {base_size + 1}L, (position - {remainder}) div {max(base_size, 1)}L)"""
    return numbered.selectExpr("*", f"int({chunk_expr}) AS chunk")


def sample_exactly(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Uniformly sample `size` rows, independent of partitioning. `key` must be unique."""
    return df.orderBy(F.expr(f"xxhash64({int(seed)}L, {key})"), key).limit(size)


def _number_rows_globally(
    df: DataFrame, order: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Number the rows of each sorted range partition, offset by the sizes of earlier partitions."""
    sort_keys = [_sort_key(key) for key in order]
    partition_expr = f"int(shiftright(_serial, {_ROW_BITS}))"
    sorted_df, metrics = materialize_with_metrics(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr("*", "monotonically_increasing_id() AS _serial"),
        compact=True,
        rows="count(*)",
        last_range=f"max({partition_expr})",
    )
    if not metrics["last_range"]:
        return sorted_df.withColumnRenamed("_serial", name), metrics["rows"]
    sizes = dict(sorted_df.groupBy(F.expr(partition_expr)).count().collect())
    ordered_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes) + 1)
    )
    *offsets, row_count = accumulate(ordered_sizes, initial=0)
    offset_expr = (
        f"array({', '.join(f'{start}L' for start in offsets)})[{partition_expr}]"
    )
    position_expr = f"{offset_expr} + pmod(_serial, {1 << _ROW_BITS}L) AS {name}"
    return sorted_df.selectExpr("*", position_expr).drop("_serial"), row_count


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(f"`{column}`" for column in df.columns if column not in keys)
    deduplicated = df.groupBy(*keys).agg(
        *named_exprs(
            _picked=f"{agg_func}(struct({value_cols}), struct({', '.join(order)}))"
        )
    )
    return deduplicated.selectExpr(
        *(
            f"`{column}`" if column in keys else f"_picked.`{column}`"
            for column in df.columns
        )
    )


def _over_clause(within: Sequence[str], order: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(within)} ORDER BY {', '.join(order)})"


def _sort_key(key: str) -> Column:
    return F.desc(key.removesuffix(" DESC")) if key.endswith(" DESC") else F.col(key)
