"""Streaming jobs that update court lookups and flags as victims and portal records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.jobs.outputs import Outputs
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import first_per_key
from blotter.plans.courts import known_cases
from blotter.plans.victims import clean_victims
from blotter.storage.scratch import materialize
from blotter.streaming.inbox import process_available_batches, read_inbox

_VICTIM_COLUMNS = ["cartodb_id", "dc_key", "loaded_at"]


def stream_lookup_queue(inbox: str, outputs: Outputs) -> None:
    """Enqueue each incident for a court lookup exactly once, when its first victim arrives.

    The queue table itself serves as the deduplication state, so keys never expire.
    """
    queue = outputs.lookup_queue

    def process_batch(victims_df: DataFrame, batch_id: int) -> None:
        first_victims_df = first_per_key(
            victims_df, ["dc_key"], ["queued_at", "cartodb_id"]
        )
        queued_df = queue.read_matching(victims_df.select("dc_key"))
        queue.append(first_victims_df.join(queued_df, "dc_key", "left_anti"), batch_id)

    victim_stream = (
        clean_victims(read_inbox(outputs.spark, inbox, "raw_victims"))
        .filter("dc_key IS NOT NULL")
        .selectExpr("dc_key", "cartodb_id", "agency_id", "loaded_at AS queued_at")
    )
    process_available_batches(victim_stream, outputs, "lookup_queue", process_batch)


def stream_court_flags(victim_inbox: str, court_inbox: str, outputs: Outputs) -> None:
    """Update each victim's court flag, whether the victim or the court record arrives first.

    `known_at` is the later of the two arrival times. Each batch upserts only its own victims and
    those whose incident received its first court record or one with an earlier fetch time.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_cases_df = _upsert_cases(known_cases(batch_df), outputs, batch_id)
        affected_df = outputs.court_flags.read_matching(
            changed_cases_df.select("dc_key")
        )
        new_victims_df = batch_df.filter("cartodb_id IS NOT NULL")
        pending_df = materialize(
            affected_df.select(*_VICTIM_COLUMNS).union(
                new_victims_df.select(*_VICTIM_COLUMNS)
            )
        )
        cases_df = outputs.known_cases.read_matching(pending_df.select("dc_key"))
        flags_df = lookup_join(pending_df, cases_df, ["dc_key"]).selectExpr(
            "*",
            "first_fetched IS NOT NULL AS has_court_case",
            "IF(first_fetched IS NULL, NULL, greatest(first_fetched, loaded_at)) AS known_at",
        )
        outputs.court_flags.upsert(flags_df, batch_id)

    victim_stream = clean_victims(
        read_inbox(outputs.spark, victim_inbox, "raw_victims")
    ).select(*_VICTIM_COLUMNS)
    court_stream = read_inbox(outputs.spark, court_inbox, "court_records")
    combined_stream = victim_stream.unionByName(
        court_stream.select("dc_number", "fetched_at"), allowMissingColumns=True
    )
    process_available_batches(combined_stream, outputs, "court_flags", process_batch)


def _upsert_cases(incoming_df: DataFrame, outputs: Outputs, batch_id: int) -> DataFrame:
    """Upsert and return the cases that are new or have an earlier fetch time than is stored."""
    table = outputs.known_cases
    existing_df = table.read_matching(incoming_df.select("dc_key")).toDF(
        "dc_key", "stored_at"
    )
    joined_df = incoming_df.join(existing_df, "dc_key", "left")
    table.upsert(
        joined_df.filter("stored_at IS NULL OR first_fetched < stored_at"), batch_id
    )
    return table.read_version(batch_id)
