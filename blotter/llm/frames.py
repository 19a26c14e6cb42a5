"""Shared DataFrame utilities for the corpus operators."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from blotter.llm.ragged import bounded_slices
from blotter.storage.files import get_input_bytes
from blotter.storage.scratch import materialize_with_metrics

# Bytes of text a task processes at once. Bounds array sizes regardless of Spark's batch size.
SLICE_BYTES = 2 << 20
# Row limit for broadcasting narrow numeric tables, which avoids shuffling the document text.
MOST_BROADCAST_ROWS = 1_000_000
# Spark's default allows 64 MB Arrow batches, and the JVM and Python each hold several copies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
_FEWEST_BYTES_PER_TASK = 512 << 10
_AMPLE_BYTES_PER_TASK = 8 << 20


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def clean_text_col(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name).cast("string")), F.lit(""))


def select_id_and_text(df: DataFrame, key: str, text: str) -> DataFrame:
    """Select the key and cleaned text as `id, text`, dropping rows with a null id."""
    selected_df = df.select(
        quoted_col(key).cast("bigint").alias("id"), clean_text_col(text).alias("text")
    )
    return selected_df.where("id IS NOT NULL")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid4().hex}"


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Repartition an input whose files are too small to use every core; leave others unchanged.

    Also sets the session's Arrow batch size limit to `BATCH_BYTES` unless it is already configured.
    """
    spark = df.sparkSession
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    cores = spark.sparkContext.defaultParallelism
    input_bytes = get_input_bytes(df)
    if (
        input_bytes is None
        or not 2 * _FEWEST_BYTES_PER_TASK <= input_bytes < cores * _AMPLE_BYTES_PER_TASK
    ):
        return df
    return df.repartition(min(cores, input_bytes // _FEWEST_BYTES_PER_TASK))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `limit` bytes of `text`. A single text is never split."""
    for batch in batches:
        for rows in bounded_slices(_value_lengths(batch["text"]), limit):
            yield batch[rows]
    _release_unused_memory()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by `key`."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or pending and pending[0][key][0] != batch[key][0]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of the `source` column.

    Only `source` is serialized to Python. Existing columns with the same names are replaced.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in bounded_slices(_value_lengths(batch), limit):
                results = zip(compute(batch[rows]), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        _release_unused_memory()

    # Mark the UDF nondeterministic so that filtering on a new column does not evaluate it twice.
    compute_udf = F.arrow_udf(compute_batches, output_schema).asNondeterministic()
    struct_col = temp_column_name()
    return (
        prepare_for_python_udf(df)
        .withColumn(struct_col, compute_udf(source))
        .withColumns({name: F.col(struct_col)[name] for name in output_schema.names})
        .drop(struct_col)
    )


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow numeric table if its row count is within the limit."""
    return F.broadcast(df) if rows <= MOST_BROADCAST_ROWS else df


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a narrow numeric table and apply `broadcast_if_small`.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    materialized_df, metrics = materialize_with_metrics(df, rows="count(*)")
    return broadcast_if_small(materialized_df, metrics["rows"])


def exclude_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Return the rows of `df` whose `key` is not in the single-column DataFrame `ids`."""
    join_key = temp_column_name()
    ids = materialize_for_join(ids.toDF(join_key))
    return df.join(ids, quoted_col(key) == F.col(join_key), "left_anti")


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a value in [0, 1), for sampling that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _release_unused_memory() -> None:
    """Release unused Arrow and malloc memory so that reused workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _value_lengths(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()
