"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is rare here. These joins detect hot keys in a sample, salt their rows and replicate the
matching rows on the other side for every salt. Sampling affects only partitioning, never the join
result. No broadcast is forced; Spark broadcasts a side once it has measured it as small.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.storage.scratch import is_small

SAMPLE_FRACTION = 0.01
# Minimum number of input rows for a key to be worth salting.
FEWEST_HOT_ROWS = 20_000
# Minimum number of join output rows for a key to be worth salting for fan-out.
FEWEST_HOT_PAIRS = 4_000_000
LEFT_SALT = "_left_salt"
RIGHT_SALT = "_right_salt"


def lookup_join(
    fact_df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: str | None = None,
) -> DataFrame:
    """Join `fact_df`, which may have hot keys, to a lookup table with few rows per key.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. `where` is an extra join condition.
    """
    join_keys = list(on)
    if salt_count_expr := _hot_key_salt_counts(fact_df, on):
        fact_df, table = _add_salt(fact_df, table, salt_count_expr, LEFT_SALT)
        join_keys.append(LEFT_SALT)
    return _join(fact_df, table, join_keys, how, where)


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], where: str | None = None
) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either side or have high fan-out."""
    fanout_salts = _fanout_salt_counts(left, right, on)
    left, right, join_keys = salt_both_sides(left, right, on, fanout_salts)
    if fanout_salts:
        # Spark sizes tasks by their input, which does not reflect the cost of high fan-out keys.
        left, right = (
            df.repartition(_num_shuffle_partitions(df), *join_keys)
            for df in (left, right)
        )
    return _join(left, right, join_keys, "inner", where)


def salt_both_sides(
    left: DataFrame, right: DataFrame, on: Sequence[str], min_salts: str | None = None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides with hot keys salted, and join keys that match each pair exactly once."""
    join_keys = list(on)
    left_salts = _hot_key_salt_counts(left, on)
    right_salts = _hot_key_salt_counts(right, on)
    if min_salts:
        left_salts = f"greatest({min_salts}, {left_salts or 1})"
        right_salts = f"greatest({min_salts}, {right_salts or 1})"
    if left_salts:
        left, right = _add_salt(left, right, left_salts, LEFT_SALT)
        join_keys.append(LEFT_SALT)
    if right_salts:
        right, left = _add_salt(right, left, right_salts, RIGHT_SALT)
        join_keys.append(RIGHT_SALT)
    return left, right, join_keys


def hot_key_condition(df: DataFrame, on: Sequence[str]) -> str | None:
    """Return a SQL predicate matching rows with a hot key, or None if no key is hot."""
    salt_count_expr = _hot_key_salt_counts(df, on)
    return salt_count_expr and f"{salt_count_expr} > 1"


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, where: str | None
) -> DataFrame:
    temp_cols = [key for key in keys if key in (LEFT_SALT, RIGHT_SALT)]
    if where is None:
        joined = left.join(right, keys, how)
    else:
        right_aliases = {key: f"_twin_{key}" for key in keys}
        condition = " AND ".join(
            [*(f"{key} = {right_aliases[key]}" for key in keys), f"({where})"]
        )
        joined = left.join(
            right.withColumnsRenamed(right_aliases), F.expr(condition), how
        )
        temp_cols += right_aliases.values()
    return joined.drop(*temp_cols) if temp_cols else joined


def _add_salt(
    skewed: DataFrame, other: DataFrame, salt_count_expr: str, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt `skewed` and replicate the rows of `other` for every salt.

    A row's salt depends on its partition and numeric columns, not on row order, so it is stable
    across task retries.
    """
    numeric_cols = [
        f"`{name}`" for name, dtype in skewed.dtypes if dtype in ("bigint", "double")
    ]
    hash_expr = f"hash({', '.join(['spark_partition_id()', *numeric_cols])})"
    return (
        skewed.selectExpr("*", f"pmod({hash_expr}, {salt_count_expr}) AS {salt_col}"),
        other.selectExpr(
            "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS {salt_col}"
        ),
    )


def _hot_key_salt_counts(df: DataFrame, on: Sequence[str]) -> str | None:
    """Return a SQL expression for the salt count of each row's key, or None if no key is hot.

    A key is hot when it would fill more than half of an average shuffle partition, so there are
    at most twice as many hot keys as partitions.
    """
    if is_small(df):
        return None
    max_hot_keys = 2 * _num_shuffle_partitions(df)
    hash_expr = f"xxhash64({', '.join(on)})"
    sample = (
        df.select(*on).sample(SAMPLE_FRACTION, seed=0).selectExpr(f"{hash_expr} AS key")
    )
    counts = (
        sample.rollup("key")
        .count()
        .filter(f"count >= {FEWEST_HOT_ROWS * SAMPLE_FRACTION}")
    )
    # The rollup's grand total (the row with a null key) sorts first.
    top_counts = counts.orderBy(F.desc("count"), "key").take(max_hot_keys + 1)
    key_loads = [
        (key_hash, count * max_hot_keys // top_counts[0]["count"])
        for key_hash, count in top_counts[1:]
    ]
    return _salt_count_expr(hash_expr, key_loads)


def _fanout_salt_counts(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> str | None:
    """Return a salt count expression for keys with high join fan-out, or None if there are none.

    Even small tables can have such keys. Both sides are salted, so each uses the square root of
    the number of splits that the output needs.
    """
    hash_expr = f"xxhash64({', '.join(on)})"
    max_hot_keys = 2 * _num_shuffle_partitions(left)

    def sample_keys(df: DataFrame, weight_col: str) -> DataFrame:
        fraction = 1.0 if is_small(df) else SAMPLE_FRACTION
        sample = df.select(*on).dropna().sample(fraction, seed=0)
        return sample.selectExpr(
            f"{hash_expr} AS key", f"1D / {fraction} AS {weight_col}"
        )

    hot_keys = (
        sample_keys(left, "ours")
        .unionByName(sample_keys(right, "theirs"), allowMissingColumns=True)
        .groupBy("key")
        .agg(F.expr("sum(ours) * sum(theirs) AS pairs"))
        .filter(f"pairs >= {FEWEST_HOT_PAIRS}")
        .orderBy(F.desc("pairs"))
        .take(max_hot_keys)
    )
    total_pairs = sum(row.pairs for row in hot_keys)
    return _salt_count_expr(
        hash_expr,
        [
            (row.key, int((max_hot_keys * row.pairs / total_pairs) ** 0.5))
            for row in hot_keys
        ],
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_count_expr(key: str, key_loads: Sequence[tuple[int, int]]) -> str | None:
    hashes_by_salt_count = defaultdict(list)
    for key_hash, load in key_loads:
        if load:
            hashes_by_salt_count[1 << load.bit_length()].append(f"{key_hash}L")
    cases = [
        f"WHEN {key} IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 1 END" if cases else None
