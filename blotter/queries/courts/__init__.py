"""Court case queries: flags, the weekly lookup, dockets and case statistics per incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.courts import merge_court_load, refresh_court_records
from blotter.jobs.outputs import Outputs
from blotter.plans import courts
from blotter.plans.victims import incidents
from blotter.queries.inputs import (
    load_clean_victims,
    load_publishable_victims,
    create_outputs_with_archive,
)
from blotter.sources.tables import read_table
from blotter.streaming.inbox import split_by_time

NUM_LOADS = 2


def court_case_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each victim's incident has a court case."""
    victims = load_clean_victims(spark, data_dir).select("cartodb_id", "dc_key")
    return courts.flag_court_cases(victims, _read_court_records(spark, data_dir))


def incident_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split distinct published incidents into ten balanced lookup chunks, in archive order."""
    victims = courts.with_archive_order(load_publishable_victims(spark, data_dir))
    return courts.chunk_incidents(
        victims.select("dc_key", "cartodb_id", "year", "place")
    )


def court_records_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job and return the court records for every incident in the victim archive."""
    outputs = create_outputs_with_archive(spark, data_dir)
    return refresh_court_records(
        _read_court_records(spark, data_dir), outputs, run="weekly"
    )


def court_docket_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert court record batches and return the latest state per incident and docket."""
    outputs = Outputs.temporary(spark)
    for batch in split_by_time(
        _read_court_records(spark, data_dir), "fetched_at", NUM_LOADS
    ):
        merge_court_load(batch, outputs)
    return outputs.dockets.read()


def incident_court_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's court record and docket counts and days to first filing."""
    return _load_case_summaries(spark, data_dir).selectExpr(
        "dc_key", "n_records", "n_dockets", "first_filed", "days_to_case"
    )


def court_case_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute court case rates and time to filing for fatal and non-fatal incidents, by year."""
    return courts.case_cohorts(_load_case_summaries(spark, data_dir))


def unmatched_court_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed or unknown court incident numbers that match no victim."""
    return courts.unmatched_incident_numbers(
        _read_court_records(spark, data_dir), load_clean_victims(spark, data_dir)
    )


def linked_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of incidents connected by shared court dockets."""
    return courts.incident_groups(_read_court_records(spark, data_dir))


def _read_court_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "court_records")


def _load_case_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return courts.summarize_cases(
        incidents(load_clean_victims(spark, data_dir)),
        _read_court_records(spark, data_dir),
    )
