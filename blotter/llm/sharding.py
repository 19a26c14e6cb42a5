"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the rows whose hash starts with its prefix. All rows start in one bucket, and a
bucket splits on the next bit only if it exceeds the size limit. A directory maps leading hash bits
to buckets; a bucket with a shorter prefix occupies multiple slots. When data is added, a shard's
rows can only move to its descendants, and all other shards keep their names and rows.

Each pass computes bucket sizes for a range of depths and produces one directory page. Later pages
cover only the buckets that are still too large, so a deep split does not double the directory.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.sql import named_exprs
from blotter.llm.frames import quoted_col, temp_column_name
from blotter.operators.joins import lookup_join
from blotter.storage.scratch import materialize, materialize_with_metrics

SHARD_BYTES = 16 << 20
# A row's hash is a prefix of its key's MD5, followed by bits hashed from the whole row. The row
# bits matter only when a single key overflows a shard. If duplicate rows overflow a shard, their
# row bits are salted with a unique row id.
KEY_BITS, ROW_BITS = 36, 27
HASH_BITS = KEY_BITS + ROW_BITS
# Extra hash bits examined per pass, beyond what uniformly distributed rows would need.
_SPARE_BITS = 3
_MIN_BITS_PER_PASS = 8


def write_shards(
    df: DataFrame,
    folder: str,
    key: str = "doc_id",
    payload_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> ShardSet:
    """Write `df` as Parquet shards with at most `shard_bytes` of `payload_col` data each.

    Shard names are `b` followed by the hash prefix, e.g. `b0110`. A null payload counts as zero
    bytes, and a null key is hashed as the empty string. A key that exceeds the limit spans multiple
    shards, even if its rows are duplicates. A single row over the limit gets its own shard, flagged
    `oversized`. An existing `shard` column is replaced. Empty input produces no shards.
    Fails if `folder` already contains shards.
    """
    if shard_bytes < 1:
        raise ValueError("A shard must hold at least one byte.")
    df = df.drop("shard")
    hash_col = temp_column_name()
    payload_size = F.coalesce(F.octet_length(quoted_col(payload_col)), F.lit(0))
    hash_and_size = F.col(hash_col).alias("hash"), payload_size.alias("n_bytes")
    sharded_df = df.withColumn(hash_col, _row_hash(df, key))
    pages, skewed_hash_dfs = _split_buckets(
        sharded_df.select(*hash_and_size), shard_bytes
    )
    if skewed_hash_dfs:
        sharded_df = _salt_skewed_hashes(
            sharded_df, hash_col, reduce(DataFrame.union, skewed_hash_dfs)
        )
        pages, _ = _split_buckets(sharded_df.select(*hash_and_size), shard_bytes)

    slot_col = temp_column_name()
    shard_cols = [temp_column_name() for _ in pages]
    for (depth, buckets_df), shard_col in zip(pages.items(), shard_cols):
        directory_df = _build_directory_page(buckets_df, depth).toDF(
            slot_col, shard_col
        )
        sharded_df = sharded_df.withColumn(
            slot_col, F.shiftright(hash_col, HASH_BITS - depth)
        )
        sharded_df = lookup_join(sharded_df, directory_df, [slot_col])
    sharded_df = sharded_df.select(
        *map(quoted_col, df.columns), F.coalesce(*shard_cols).alias("shard")
    )
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(f"{folder}/rows")
    sharded_df.limit(0).write.parquet(f"{folder}/schema")
    reduce(DataFrame.unionByName, pages.values()).write.parquet(f"{folder}/buckets")
    return ShardSet(df.sparkSession, folder)


class ShardSet:
    """Reader for a folder written by `write_shards`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def buckets(self) -> DataFrame:
        """Return `shard, depth, prefix, n_rows, n_bytes, oversized` for each shard."""
        return self.spark.read.parquet(f"{self.folder}/buckets")

    def rows(self) -> DataFrame:
        """Return all rows, including the `shard` partition column."""
        schema = self.spark.read.parquet(f"{self.folder}/schema").schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/rows")

    def find(self, key: str, value: str | int) -> DataFrame:
        """Return the rows whose sharding `key` equals `value`, using partition pruning."""
        key_prefix = f"b{int(hashlib.md5(str(value).encode()).hexdigest(), 16):0128b}"[
            : 1 + KEY_BITS
        ]
        shard_filter = F.lit(key_prefix).startswith(
            F.substring("shard", 1, 1 + KEY_BITS)
        )
        return self.rows().filter(shard_filter & (quoted_col(key) == value))


def _row_hash(df: DataFrame, key: str) -> Column:
    digest = F.md5(F.coalesce(quoted_col(key).cast("string"), F.lit("")))
    key_hash = F.conv(F.substring(digest, 1, KEY_BITS // 4), 16, 10).cast("bigint")
    # Spark cannot hash map or variant columns, so cast them to strings first.
    hashable_cols = [
        (
            quoted_col(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else quoted_col(name)
        )
        for name, dtype in df.dtypes
    ]
    return F.shiftleft(key_hash, ROW_BITS) + F.pmod(
        F.xxhash64(*hashable_cols), F.lit(1 << ROW_BITS)
    )


def _salt_skewed_hashes(
    df: DataFrame, hash_col: str, skewed_hashes_df: DataFrame
) -> DataFrame:
    """Salt the row bits of skewed hashes, materializing them so that retries see the same salt."""
    skewed_hashes_df = materialize(skewed_hashes_df.toDF(hash_col))
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << ROW_BITS))
    skewed_rows_df = lookup_join(df, skewed_hashes_df, [hash_col], "left_semi")
    skewed_rows_df = materialize(
        skewed_rows_df.withColumn(hash_col, F.col(hash_col).bitwiseXOR(salt))
    )
    return lookup_join(df, skewed_hashes_df, [hash_col], "left_anti").unionByName(
        skewed_rows_df
    )


def _split_buckets(
    sizes_df: DataFrame, limit: int
) -> tuple[dict[int, DataFrame], list[DataFrame]]:
    """Split buckets over `limit` and return the leaf buckets, keyed by directory page depth.

    Also returns DataFrames of any skewed hashes: those shared by rows that jointly exceed `limit`.
    """
    pending_df, metrics = materialize_with_metrics(sizes_df, largest="sum(n_bytes)")
    is_skewed = f"NOT splits AND n_bytes > {limit} AND n_rows > 1"
    pages, skewed_hash_dfs, min_depth = {}, [], 0
    while True:
        bits_needed = ((metrics["largest"] or 0) // limit).bit_length() + _SPARE_BITS
        max_depth = min(min_depth + max(bits_needed, _MIN_BITS_PER_PASS), HASH_BITS)
        buckets_df, metrics = materialize_with_metrics(
            _split_depth_range(pending_df, min_depth, max_depth, limit),
            largest="max(IF(splits, n_bytes, NULL))",
            deepest="max(IF(splits, NULL, depth))",
            crowded=f"count_if({is_skewed})",
        )
        if metrics["crowded"]:
            skewed_hash_dfs.append(buckets_df.filter(is_skewed).select("low"))
        if metrics["deepest"] is not None or metrics["largest"] is None:
            pages[metrics["deepest"] or 0] = buckets_df.filter("NOT splits").selectExpr(
                "'b' || lpad(bin(prefix), depth, '0') AS shard",
                *(
                    "depth",
                    "prefix",
                    "n_rows",
                    "n_bytes",
                    f"n_bytes > {limit} AS oversized",
                ),
            )
        if metrics["largest"] is None:
            return pages, skewed_hash_dfs
        pending_df = pending_df.withColumn(
            "prefix", F.shiftright("hash", HASH_BITS - max_depth)
        )
        to_split_df = buckets_df.filter("splits").select("prefix")
        pending_df = materialize(
            lookup_join(pending_df, to_split_df, ["prefix"], "left_semi")
        )
        min_depth = max_depth + 1


def _split_depth_range(
    sizes_df: DataFrame, min_depth: int, max_depth: int, limit: int
) -> DataFrame:
    """Return the leaf buckets in this depth range and the buckets at `max_depth` that still split."""
    agg_exprs = named_exprs(
        n_bytes="sum(n_bytes)", n_rows="sum(n_rows)", low="min(low)", high="max(high)"
    )
    sibling_window = "OVER (PARTITION BY depth, prefix >> 1)"
    return (
        sizes_df.selectExpr("n_bytes", "1 AS n_rows", "hash AS low", "hash AS high")
        .groupBy(F.shiftright("low", HASH_BITS - max_depth).alias("slot"))
        .agg(*agg_exprs)
        .selectExpr("*", f"explode(sequence({min_depth}, {max_depth})) AS depth")
        .groupBy("depth", F.expr(f"shiftright(slot, {max_depth} - depth) AS prefix"))
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            f"n_bytes > {limit} AND low < high AS splits",
            f"""sum(n_bytes) {sibling_window} > {limit}
                AND min(low) {sibling_window} < max(high) {sibling_window} AS parent_splits""",
        )
        .filter(f"(parent_splits OR depth = 0) AND (NOT splits OR depth = {max_depth})")
    )


def _build_directory_page(buckets_df: DataFrame, depth: int) -> DataFrame:
    """Build the `slot, shard` lookup table, materialized so Spark broadcasts it only if small."""
    suffix_bits = f"{depth} - depth"
    slots_expr = f"sequence(shiftleft(prefix, {suffix_bits}), shiftleft(prefix + 1, {suffix_bits}) - 1)"
    return materialize(buckets_df.selectExpr(f"explode({slots_expr}) AS slot", "shard"))
