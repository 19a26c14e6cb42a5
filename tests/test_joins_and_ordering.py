"""Tests for joins and ordering: skew handling may change partitioning but never results."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from blotter.operators import ordering
from blotter.operators.joins import skew_join, lookup_join, salt_both_sides
from blotter.operators.layout import evaluate_once
from blotter.storage.scratch import materialize
from tests.builders import make_df, collect_sorted_rows, override_conf


def make_skewed_df(spark, num_rows: int, value_column: str):
    """Build a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE pmod(id, 3) WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(num_rows).selectExpr(key_expr, f"id AS {value_column}")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    facts_df = make_skewed_df(spark, 300, "fact")
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        lookup_join(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_skew_join_handles_hot_key_on_both_sides(spark, as_if_large):
    left_df = make_skewed_df(spark, 90, "a")
    right_df = make_skewed_df(spark, 60, "b")
    expected = collect_sorted_rows(left_df.join(right_df, "key").filter("a <= b"))
    assert (
        collect_sorted_rows(skew_join(left_df, right_df, ["key"], "a <= b")) == expected
    )


def test_hot_keys_are_detected_by_sampling_and_salted(spark):
    left_df, _, join_keys = salt_both_sides(
        make_skewed_df(spark, 300_000, "a"), make_skewed_df(spark, 9, "b"), ["key"]
    )
    max_rows_per_key = (
        left_df.groupBy(*join_keys).count().selectExpr("max(count)").first()[0]
    )
    assert max_rows_per_key < 300_000 / 16


def test_high_fanout_key_in_small_tables_is_spread_across_partitions(spark):
    left_df, right_df = (
        materialize(make_skewed_df(spark, 9000, name).coalesce(1)) for name in "ab"
    )
    joined_df = skew_join(left_df, right_df, ["key"]).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [size for _, size in joined_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 3000 * 3000 + 3000
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_row_numbers_and_lags_match_window_functions(spark, either_way, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_STRETCH", 7)
    df = materialize(
        make_skewed_df(spark, 200, "id").selectExpr(
            "nvl(key, 1) AS key", "hash(id) AS t"
        )
    )
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        actual = ordering.number_rows(df, ["t DESC"], name="overall")
        actual = ordering.number_rows(actual, ["t"], ["key"])
        actual = collect_sorted_rows(
            ordering.with_lag_columns(actual, ["key"], ["t"], earlier="t")
        )
    expected_df = df.selectExpr(
        "*",
        "row_number() OVER (ORDER BY t DESC) - 1",
        "row_number() OVER (PARTITION BY key ORDER BY t) - 1",
        "lag(t) OVER (PARTITION BY key ORDER BY t)",
    )
    assert actual == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("rows", "sizes"), [(8, [3, 3, 2]), (9, [3, 3, 3]), (2, [1, 1]), (0, [])]
)
def test_balanced_chunks_are_contiguous_with_largest_first(spark, rows, sizes):
    chunks = [
        chunk
        for _, _, chunk in collect_sorted_rows(
            ordering.assign_balanced_chunks(spark.range(rows), ["id"], 3)
        )
    ]
    assert chunks == [chunk for chunk, size in enumerate(sizes) for _ in range(size)]


def test_first_and_last_per_key_preserve_nulls(spark):
    df = make_df(
        spark, "k int, t int, v string", [(1, 2, "b"), (1, 1, None), (1, 3, None)]
    )
    assert collect_sorted_rows(ordering.first_per_key(df, ["k"], ["t"])) == [
        (1, 1, None)
    ]
    assert collect_sorted_rows(ordering.last_per_key(df, ["k"], ["t"])) == [
        (1, 3, None)
    ]


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    keys = [(key,) for key in range(1000)]
    shuffled_df = make_df(
        spark, "id bigint", random.Random(1).sample(keys, 1000)
    ).repartition(5)
    sampled_rows = collect_sorted_rows(
        ordering.sample_exactly(spark.range(1000), "id", 100)
    )
    assert sampled_rows == collect_sorted_rows(
        ordering.sample_exactly(shuffled_df, "id", 100)
    )
    assert sampled_rows != collect_sorted_rows(
        ordering.sample_exactly(shuffled_df, "id", 100, seed=1)
    )
    quartile_counts = Counter(key // 250 for (key,) in sampled_rows)
    assert len(set(sampled_rows)) == 100
    assert all(8 <= quartile_counts[quartile] <= 43 for quartile in range(4))


def test_evaluate_once_prevents_recomputation_in_filter(spark, capsys):
    hashed_df = spark.range(9).selectExpr(
        "id", "sha2(string(id), 256) AS a", "md5(string(id)) AS b"
    )
    evaluate_once(hashed_df, "a").filter("a > '1' AND a < 'e'").select("a").explain()
    plan = capsys.readouterr().out
    assert (plan.count("sha2"), plan.count("md5")) == (1, 0)
