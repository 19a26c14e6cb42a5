"""Victim queries: cleaning, validation, incident rollups and diffs between downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.downloads import load_download, merge_download
from blotter.jobs.outputs import Outputs
from blotter.operators.ordering import sample_exactly
from blotter.plans import downloads
from blotter.plans.victims import (
    CLEAN_COLUMNS,
    clean_victims,
    incidents,
    find_duplicate_victims,
)
from blotter.queries.inputs import load_clean_victims, load_earlier_download
from blotter.schemas import CLEAN_PROPERTIES
from blotter.sources.tables import read_table

TRIAL_INCIDENTS = 100


def victims_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each victim's cleaned incident key, time, race, sex, age, age group and fatal flag."""
    return load_clean_victims(spark, data_dir).selectExpr(*CLEAN_COLUMNS)


def incident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate victim, death and minor counts and the first and last timestamp per incident."""
    return incidents(load_clean_victims(spark, data_dir))


def incident_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 incidents for a trial run of the court job."""
    population = incident_rollup(spark, data_dir).select("dc_key", "n_victims")
    return sample_exactly(population, "dc_key", TRIAL_INCIDENTS)


def duplicate_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate victim records, each with the ID of the original record."""
    return find_duplicate_victims(load_clean_victims(spark, data_dir))


def geojson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the prior GeoJSON download into typed feature rows, quarantining malformed pages."""
    return load_download(
        read_table(spark, data_dir, "prior_download"), Outputs.temporary(spark)
    )


def unreadable_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined pages of the prior download so they can be refetched."""
    outputs = Outputs.temporary(spark)
    load_download(read_table(spark, data_dir, "prior_download"), outputs)
    return outputs.unreadable_pages.read()


def download_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the victim records added, withdrawn or corrected since the prior download."""
    return downloads.diff_victims(*_load_both_downloads(spark, data_dir))


def victims_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current download into the prior one and return the stored victim records."""
    outputs = Outputs.temporary(spark)
    for download in _load_both_downloads(spark, data_dir):
        merge_download(download, outputs)
    return clean_victims(
        downloads.as_raw_victims(outputs.stored_victims.read())
    ).selectExpr(
        "cartodb_id",
        "dc_key",
        "date",
        "race",
        "sex",
        "age",
        "fatal",
        "revision",
        "withdrawn",
    )


def _load_both_downloads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        downloads.deduplicate_victims(load_earlier_download(spark, data_dir)),
        downloads.raw_values(read_table(spark, data_dir, "raw_victims")),
    )
