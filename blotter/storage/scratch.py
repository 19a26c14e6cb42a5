"""Materialization of intermediate results in the cluster's shared storage.

A result that several steps reuse is written once as Parquet under `spark.checkpoint.dir`. This
truncates its lineage, survives executor loss and gives the planner accurate size statistics.
"""

from __future__ import annotations

import atexit
import logging
import re
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from blotter.functions.sql import named_exprs
from blotter.storage.files import resolve_hadoop_path, get_input_bytes

log = logging.getLogger(__name__)

# Scratch tables are short-lived and read in full, so favor write speed over compression. This
# also keeps their on-disk size close to their in-memory size, which matters for broadcast joins.
_FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Favor compression for the largest tables (all victims, places or streets), whose labels repeat.
_COMPACT_WRITE_OPTIONS = _FAST_WRITE_OPTIONS | {
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_MAX_SMALL_TABLE_BYTES = 32 << 20
_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def scratch_folder(spark: SparkSession, purpose: str = "step") -> str:
    """Return a unique scratch path that every executor can access."""
    folder = (
        f"{_get_shared_scratch_root(spark).rstrip('/')}/blotter-{purpose}-{uuid4().hex}"
    )
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is not None:
        scoped_paths.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit."""
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scoped_paths:
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)


def materialize(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
    compact: bool = False,
) -> DataFrame:
    """Write `df` to scratch storage and read it back, using `session` for the read if given.

    Set `compact` for large tables with many repeated values.
    """
    spark = session or df.sparkSession
    folder = scratch_folder(spark)
    options = _COMPACT_WRITE_OPTIONS if compact else _FAST_WRITE_OPTIONS
    df.write.options(**options).partitionBy(*partition_by).parquet(folder)
    log.debug("Stored %s in %s", df.columns, folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, *, compact: bool = False, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize `df` and collect table-level aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *named_exprs(**metric_exprs)), compact=compact
    )
    return materialized_df, observation.get


def materialize_if_large(df: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize `df` unless it is small, so sampling for hot keys does not compute it twice."""
    return df if is_small(df) else materialize(df, compact=compact)


def is_small(df: DataFrame) -> bool:
    """Return whether the input files of `df` are small enough in total to broadcast.

    Key skew in such a table cannot overload a task. A DataFrame that is not backed by files has
    an unknown size and is treated as large.
    """
    size = get_input_bytes(df)
    return size is not None and size <= min(
        _get_broadcast_threshold(df.sparkSession), _MAX_SMALL_TABLE_BYTES
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def _get_shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    folder = tempfile.mkdtemp(prefix="blotter-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"
