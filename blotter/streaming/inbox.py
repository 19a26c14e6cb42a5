"""Utilities to stream from an inbox folder and to backfill one from a stored table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.outputs import Outputs
from blotter.schemas import SOURCE_SCHEMAS
from blotter.storage.scratch import materialize, scratch_scope

# Approximate micro-batch size when processing a large backlog.
BYTES_PER_BATCH = 64 << 30


def read_inbox(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream the Parquet files that land in `folder`, using the given source table's schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table_name])
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(folder)


def process_available_batches(
    stream: DataFrame,
    outputs: Outputs,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `process_batch` with each available micro-batch and its batch ID.

    After a restart, Spark replays the last batch with the same ID. `process_batch` uses that ID as
    the version of the tables it writes, which makes the replay idempotent. Each batch is
    materialized first, so it can be read repeatedly and joined with adaptive query execution.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(outputs.spark):
            process_batch(materialize(batch_df, session=outputs.spark), batch_id)

    (
        stream.writeStream.foreachBatch(materialize_and_process)
        .outputMode(mode)
        .option("checkpointLocation", outputs.path(f"checkpoints/{checkpoint_name}"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def split_by_time(
    df: DataFrame, timestamp_column: str, num_loads: int
) -> list[DataFrame]:
    """Split `df` into chronological loads of similar size by a non-null timestamp column."""
    day_expr = f"unix_date(date({timestamp_column}))"
    percentiles = ", ".join(f"{i / num_loads}D" for i in range(1, num_loads + 1))
    cutoff_days = df.selectExpr(
        f"approx_percentile({day_expr}, array({percentiles}))"
    ).first()[0]
    bounds = [-(1 << 31), *(cutoff_days or [0] * num_loads)[:-1], (1 << 31) - 1]
    return [
        df.filter(f"{day_expr} > {lower} AND {day_expr} <= {upper}")
        for lower, upper in pairwise(bounds)
    ]


def backfill(
    loads_by_inbox: Mapping[str, Sequence[DataFrame]], run_job: Callable[[], None]
) -> None:
    """Append one load at a time to each inbox, running the streaming job after each round."""
    for loads in zip(*loads_by_inbox.values(), strict=True):
        for inbox, load_df in zip(loads_by_inbox, loads):
            load_df.write.mode("append").parquet(inbox)
        run_job()
