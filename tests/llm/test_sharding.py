"""Tests for sharding by extendible hashing against a recursive bucket-splitting reference."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from blotter.llm.sharding import write_shards
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, with_conflicting_columns


def reference_shard_split(
    sizes: dict[int, int], limit: int, prefix: str = ""
) -> dict[int, str]:
    if sum(sizes.values()) <= limit or len(sizes) == 1:
        return dict.fromkeys(sizes, f"b{prefix}")
    child_buckets = {"0": {}, "1": {}}
    for key, size in sizes.items():
        hash_bits = f"{int(hashlib.md5(str(key).encode()).hexdigest(), 16):0128b}"
        child_buckets[hash_bits[len(prefix)]][key] = size
    left_shards, right_shards = (
        reference_shard_split(bucket, limit, prefix + bit)
        for bit, bucket in child_buckets.items()
    )
    return left_shards | right_shards


def test_splits_only_oversized_buckets(spark, tmp_path, either_way):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "é" * 3000,
        *("x" * rng.choice([1, 5, 40, 600]) for _ in range(600)),
    ]
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in enumerate(texts)}
    shards = write_shards(documents(spark, texts), str(tmp_path), shard_bytes=5000)
    expected = reference_shard_split(sizes, 5000)
    assert collect_sorted_rows(shards.rows()) == [
        (doc_id, text, expected[doc_id]) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(
        shards.buckets().filter("oversized"), "shard", "n_rows"
    ) == [(expected[2], 1)]
    assert len({len(name) for name in expected.values()}) > 3
    assert collect_sorted_rows(shards.find("doc_id", 7)) == [(7, texts[7], expected[7])]


def test_splits_skewed_key_across_shards(spark, tmp_path):
    rows = [
        (doc_id, "x" * 100, ["hot", None, str(doc_id)][doc_id % 3])
        for doc_id in range(300)
    ]
    df = make_df(spark, f"{DOCUMENT_SCHEMA}, source string", rows)
    shards = write_shards(df, str(tmp_path), key="source", shard_bytes=2000)
    assert shards.buckets().selectExpr(
        "max(n_bytes) <= 2000", "sum(n_rows)"
    ).first() == (True, 300)
    assert collect_sorted_rows(shards.rows().drop("shard")) == rows
    assert shards.find("source", "hot").count() == 100


def test_splits_duplicate_rows_across_shards_within_size_limit(
    spark, tmp_path, either_way
):
    rows = [(0, "x" * 100)] * 100 + [(doc_id, "y" * 100) for doc_id in range(1, 201)]
    shards = write_shards(
        make_df(spark, DOCUMENT_SCHEMA, rows), str(tmp_path), shard_bytes=2000
    )
    assert shards.buckets().selectExpr(
        "max(n_bytes) <= 2000", "sum(n_rows)"
    ).first() == (True, 300)
    row_counts_df = shards.rows().groupBy("shard").count()
    assert collect_sorted_rows(row_counts_df) == collect_sorted_rows(
        shards.buckets(), "shard", "n_rows"
    )
    assert collect_sorted_rows(shards.rows().drop("shard")) == rows
    assert shards.find("doc_id", 0).count() == 100


def test_oversized_duplicate_rows_get_separate_shards_and_keep_all_columns(
    spark, tmp_path
):
    df = make_df(spark, DOCUMENT_SCHEMA, [(None, "abc")] * 3).withColumn(
        "tags", F.expr("map(1, 2)")
    )
    df = with_conflicting_columns(df, "shard", "hash", "prefix")
    shards = write_shards(df, str(tmp_path), shard_bytes=2)
    expected = [(None, "abc", {1: 2}, "extra", "extra", "extra")] * 3
    assert shards.rows().drop("shard").collect() == expected
    assert (
        collect_sorted_rows(shards.buckets(), "n_rows", "n_bytes", "oversized")
        == [(1, 3, True)] * 3
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_shards(documents(spark, []), str(tmp_path))
    assert (shards.rows().count(), shards.buckets().count()) == (0, 0)
    with pytest.raises(ValueError, match="one byte"):
        write_shards(documents(spark, []), str(tmp_path), shard_bytes=0)
