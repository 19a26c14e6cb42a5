"""Queries that backfill the streaming jobs from the source tables, restarting after each batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.homicides import read_history
from blotter.jobs.outputs import Outputs
from blotter.plans.locations import Gazetteer
from blotter.schemas import LAYERS
from blotter.sources.tables import Sources
from blotter.streaming.courts import stream_court_flags, stream_lookup_queue
from blotter.streaming.homicides import stream_homicide_totals
from blotter.streaming.inbox import backfill, split_by_time
from blotter.streaming.victims import (
    stream_block_bursts,
    stream_daily_counts,
    stream_enriched_victims,
)

NUM_LOADS = 3

_ARRIVAL_TIME_COLUMNS = {
    "raw_victims": "loaded_at",
    "court_records": "fetched_at",
    "stats_pages": "fetched_at",
}


def victims_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid victims from the stream, cleaned and enriched with locations and labels."""
    gazetteer = Gazetteer(Sources(spark, data_dir))
    outputs = _run_backfill(
        gazetteer.sources,
        ["raw_victims"],
        lambda inbox, out: stream_enriched_victims(inbox, gazetteer, out),
    )
    location_columns = ["lon", "lat", *LAYERS, "segment_id"]
    return outputs.streamed_victims.read().selectExpr(
        "cartodb_id", "dc_key", "date", "fatal", *location_columns, "has_court_case"
    )


def daily_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count victims, deaths and late reports per agency and day."""
    outputs = _run_backfill(
        Sources(spark, data_dir), ["raw_victims"], stream_daily_counts
    )
    return outputs.daily_counts.read()


def block_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of repeated shootings on the same street block in the victim stream."""
    gazetteer = Gazetteer(Sources(spark, data_dir))
    outputs = _run_backfill(
        gazetteer.sources,
        ["raw_victims"],
        lambda inbox, out: stream_block_bursts(inbox, gazetteer, out),
    )
    return outputs.block_bursts.read().selectExpr(
        "string(segment_id) AS segment_id", "* EXCEPT (segment_id)"
    )


def court_flag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each victim's court flag and when it became known from two independent streams."""
    tables = ["raw_victims", "court_records"]
    outputs = _run_backfill(Sources(spark, data_dir), tables, stream_court_flags)
    return outputs.court_flags.read().drop("loaded_at")


def court_lookup_queue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each incident once for a court lookup, when its first victim record arrives."""
    outputs = _run_backfill(
        Sources(spark, data_dir), ["raw_victims"], stream_lookup_queue
    )
    return outputs.lookup_queue.read()


def homicide_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily homicide history from the page snapshot stream."""
    sources = Sources(spark, data_dir)
    outputs = _run_backfill(
        sources,
        ["stats_pages"],
        lambda inbox, out: stream_homicide_totals(inbox, sources["daily_totals"], out),
    )
    return read_history(outputs)


def _run_backfill(
    sources: Sources, tables: list[str], job: Callable[..., None]
) -> Outputs:
    """Replay `tables` in arrival order through `job`, passing their inbox paths and the outputs."""
    outputs = Outputs.temporary(sources.spark)
    batches_by_inbox = {
        outputs.path(f"inbox/{table}"): split_by_time(
            sources[table], _ARRIVAL_TIME_COLUMNS[table], NUM_LOADS
        )
        for table in tables
    }
    backfill(batches_by_inbox, lambda: job(*batches_by_inbox, outputs))
    return outputs
