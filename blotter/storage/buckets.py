"""Hash bucketing for stored tables, so that key lookups scan only the relevant buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.storage.scratch import materialize, materialize_with_metrics

BUCKET_COLUMN = "_bucket"
# Session config key and default for the bucket count of newly written data.
BUCKETS_SETTING = "spark.blotter.buckets"
DEFAULT_BUCKETS = 8


def get_num_buckets(spark: SparkSession) -> int:
    """Return the configured bucket count for newly written data."""
    return int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))


def bucket_expr(key: str, num_buckets: int) -> str:
    """Build the SQL expression for a key's bucket ID.

    The ID includes the bucket count, so data written with different counts can coexist.
    """
    return f"concat(pmod(xxhash64({key}), {num_buckets}), 'of{num_buckets}')"


def repartition_by_bucket(
    rows: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add `BUCKET_COLUMN` from the first key, then repartition by bucket and sort each partition.

    The rebalance hint lets Spark split skewed buckets.
    """
    return (
        rows.withColumn(BUCKET_COLUMN, F.expr(bucket_expr(keys[0], num_buckets)))
        .hint("rebalance", *partition_by, BUCKET_COLUMN)
        .sortWithinPartitions(*partition_by, BUCKET_COLUMN, *dict.fromkeys(keys))
    )


def prepare_bucket_lookup(
    keys_df: DataFrame, key: str, bucket_counts: Sequence[int]
) -> tuple[DataFrame, Column]:
    """Return `keys_df`, deduplicated and materialized, and a filter that selects its buckets."""
    metric_exprs = {
        f"of_{count}": f"collect_set({bucket_expr(key, count)})"
        for count in bucket_counts
    }
    keys_df, metrics = materialize_with_metrics(keys_df.distinct(), **metric_exprs)
    return keys_df, F.col(BUCKET_COLUMN).isin(
        [bucket for buckets in metrics.values() for bucket in buckets]
    )


class BucketedLookupTable:
    """A static table, bucketed and materialized once for repeated small lookups from a stream."""

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._buckets = get_num_buckets(rows.sparkSession)
        self._rows = materialize(
            repartition_by_bucket(rows, [key], self._buckets), [BUCKET_COLUMN]
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `df`."""
        keys_df, bucket_filter = prepare_bucket_lookup(
            df.select(self._key), self._key, [self._buckets]
        )
        return (
            self._rows.filter(bucket_filter)
            .drop(BUCKET_COLUMN)
            .join(keys_df, self._key, "left_semi")
        )

    def covering(self, df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the keys of `df` hash to, for a join to filter."""
        bucket_rows = (
            df.selectExpr(bucket_expr(self._key, self._buckets)).distinct().collect()
        )
        return self._rows.filter(
            F.col(BUCKET_COLUMN).isin([row[0] for row in bucket_rows])
        ).drop(BUCKET_COLUMN)
