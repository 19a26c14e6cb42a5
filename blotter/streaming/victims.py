"""Streaming jobs that incrementally update tables from incoming victim records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql import named_exprs
from blotter.jobs.outputs import Outputs
from blotter.jobs.victims import enrich_victims
from blotter.operators.joins import lookup_join
from blotter.plans.hot_spots import BURST_GAP_HOURS, IS_BURST, sessionize_shootings
from blotter.plans.locations import Gazetteer, with_areas_and_street
from blotter.plans.quality import invalid, valid
from blotter.plans.summaries import daily_counts
from blotter.plans.victims import clean_victims, dated_victims
from blotter.session import run_concurrently
from blotter.storage.scratch import materialize, materialize_with_metrics
from blotter.streaming.inbox import process_available_batches, read_inbox

_SEGMENT_DAY_KEYS = ["segment_id", "day"]


def stream_enriched_victims(inbox: str, maps: Gazetteer, outputs: Outputs) -> None:
    """Clean and enrich new victims, and append them exactly once to a table partitioned by year."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        victims = materialize(
            enrich_victims(batch_df, maps, cases.covering(clean_victims(batch_df)))
        )
        run_concurrently(
            outputs.spark,
            lambda: outputs.streamed_victims.append(
                dated_victims(valid(victims)), batch_id
            ),
            lambda: outputs.invalid_streamed_victims.append(invalid(victims), batch_id),
        )

    cases, _ = run_concurrently(outputs.spark, lambda: maps.cases, maps.prepare)
    process_available_batches(
        read_inbox(outputs.spark, inbox, "raw_victims"),
        outputs,
        "victims",
        process_batch,
    )


def stream_daily_counts(inbox: str, outputs: Outputs) -> None:
    """Upsert daily counts per agency. The state store holds one row per agency and day."""
    counts = daily_counts(
        clean_victims(read_inbox(outputs.spark, inbox, "raw_victims"))
    )
    process_available_batches(
        counts, outputs, "daily_counts", outputs.daily_counts.upsert, mode="update"
    )


def stream_block_bursts(inbox: str, maps: Gazetteer, outputs: Outputs) -> None:
    """Incrementally update the shooting bursts for each street block.

    A late-arriving record can extend a burst or merge two, so sessions within the session gap of
    a new shooting are recomputed from their stored events. Other sessions are left unchanged.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        victims = clean_victims(batch_df).select("dc_key", "incident_at", "lon", "lat")
        located_victims = dated_victims(with_areas_and_street(victims, maps)).filter(
            "segment_id IS NOT NULL"
        )
        outputs.block_events.append(located_victims, batch_id)
        new_events = outputs.block_events.read_version(batch_id)
        stored_sessions = outputs.block_spells.read_matching(
            new_events.select("segment_id"), before=batch_id
        )
        affected_sessions = _explode_affected_sessions(stored_sessions, new_events)
        affected_sessions, metrics = materialize_with_metrics(
            affected_sessions, years="collect_set(year(day))"
        )
        year_filter = F.col("year").isin(list(metrics["years"]))
        events = outputs.block_events.read_matching(
            affected_sessions.select("segment_id"), batch_id, year_filter
        )
        events = lookup_join(
            _with_day(events), affected_sessions, _SEGMENT_DAY_KEYS, "left_semi"
        )
        updated_sessions = materialize(
            sessionize_shootings(events.unionByName(_with_day(new_events)))
        )
        stale_sessions = affected_sessions.filter("day = date(start_at)")
        run_concurrently(
            outputs.spark,
            lambda: outputs.block_spells.upsert(
                updated_sessions, batch_id, stale_sessions
            ),
            lambda: outputs.block_bursts.upsert(
                updated_sessions.filter(IS_BURST),
                batch_id,
                stale_sessions.filter(IS_BURST),
            ),
        )

    maps.prepare()
    process_available_batches(
        read_inbox(outputs.spark, inbox, "raw_victims"),
        outputs,
        "block_bursts",
        process_batch,
    )


def _explode_affected_sessions(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the sessions within the session gap of any event, with one row per `day` they span.

    The gap is longer than a day, so all events for the same block and day belong to one session.
    """
    gap = f"INTERVAL {BURST_GAP_HOURS} HOURS"
    time_bounds = named_exprs(first_at="min(incident_at)", last_at="max(incident_at)")
    return (
        sessions.selectExpr(
            "*", f"date(start_at - {gap}) AS since", f"date(end_at + {gap}) AS until"
        )
        .selectExpr("*", "explode(sequence(since, until)) AS day")
        .join(
            _with_day(events).groupBy(*_SEGMENT_DAY_KEYS).agg(*time_bounds),
            _SEGMENT_DAY_KEYS,
        )
        .filter(f"first_at <= end_at + {gap} AND last_at >= start_at - {gap}")
        .select(*sessions.columns)
        .distinct()
        .selectExpr("*", "explode(sequence(date(start_at), date(end_at))) AS day")
    )


def _with_day(events: DataFrame) -> DataFrame:
    return events.selectExpr("*", "date(incident_at) AS day")
