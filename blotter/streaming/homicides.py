"""Streaming job that updates the daily homicide history as page snapshots arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.jobs.homicides import update_homicide_totals
from blotter.jobs.outputs import Outputs
from blotter.sources.tables import Sources
from blotter.streaming.inbox import process_available_batches, read_inbox


def stream_homicide_totals(
    inbox: str, daily_totals: DataFrame, outputs: Outputs
) -> None:
    """Apply new snapshots to the stored history, which is seeded from `daily_totals`.

    Each micro-batch runs through the batch job, whose decision log already makes replays
    idempotent. It scans only the buckets of the agencies in the batch and writes only the
    readings that changed.
    """

    def process_batch(pages_df: DataFrame, _batch_id: int) -> None:
        sources = Sources(
            outputs.spark, stats_pages=pages_df, daily_totals=daily_totals
        )
        update_homicide_totals(sources, outputs, whole_history=False)

    process_available_batches(
        read_inbox(outputs.spark, inbox, "stats_pages"),
        outputs,
        "homicide_totals",
        process_batch,
    )
