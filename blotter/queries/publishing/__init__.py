"""Queries that run the publishing jobs end to end and read back their output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.sql import named_exprs
from blotter.jobs import freshness
from blotter.jobs.daily import summarize_datasets, run_daily_update
from blotter.jobs.outputs import Outputs
from blotter.operators.ordering import number_rows
from blotter.plans.downloads import as_raw_victims
from blotter.plans.locations import with_areas
from blotter.plans.streets import describe_rematch
from blotter.plans.victims import clean_victims, dated_victims
from blotter.queries.inputs import (
    load_clean_victims,
    load_earlier_download,
    load_location_inputs,
)
from blotter.schemas import CLEAN_PROPERTIES, LAYERS
from blotter.session import run_concurrently
from blotter.sources.tables import Sources, read_table
from blotter.storage.archive import YearlyArchive
from blotter.storage.scratch import scratch_folder

# A fixed start time keeps the results of these queries deterministic.
STARTED_AT = datetime(2025, 2, 1, 11, 15)


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return each output dataset's row count and freshness timestamp."""
    outputs = Outputs.temporary(spark)
    run_daily_update(Sources(spark, data_dir), outputs, STARTED_AT, ignore_checks=True)
    return summarize_datasets(outputs)


def data_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of years in the victim archive, newest first."""
    return _create_clean_archive(spark, data_dir).manifest()


def yearly_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export dated victims as gzipped GeoJSON by year, newest first, and read them back."""
    archive = _create_clean_archive(spark, data_dir)
    # The manifest has at most one row per four-digit year, so it is safe to broadcast.
    features = archive.read_gzip_copies().join(F.broadcast(archive.manifest()), "year")
    return features.selectExpr(
        *("cartodb_id", "year", "year_position", "feature_no + 1 AS position"),
        *("dc_key", "date", "age", "lon", "lat"),
    )


def archive_year_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each archive year after overwriting the prior download with the current one."""
    properties = {**CLEAN_PROPERTIES, "origin": "string"}
    archive = YearlyArchive(spark, scratch_folder(spark, "archive"), properties)
    downloads = {
        "prior": clean_victims(as_raw_victims(load_earlier_download(spark, data_dir))),
        "current": load_clean_victims(spark, data_dir),
    }
    for origin, victims in downloads.items():
        archive.write(
            dated_victims(victims).selectExpr("*", f"'{origin}' AS origin"),
            gzip_copy=False,
        )
    agg_exprs = named_exprs(
        n_rows="count(*)",
        n_incidents="count(DISTINCT dc_key)",
        n_fatal="count_if(fatal)",
    )
    return archive.read().groupBy("year", "origin").agg(*agg_exprs)


def freshness_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the homicide and shooting freshness timestamps and return the freshness record."""
    outputs = Outputs.temporary(spark)
    refreshed_keys = [freshness.HOMICIDES_KEY, freshness.SHOOTINGS_KEY]
    freshness.update_freshness(
        Sources(spark, data_dir), outputs, refreshed_keys, STARTED_AT
    )
    return freshness.read_freshness(outputs)


def _create_clean_archive(spark: SparkSession, data_dir: str) -> YearlyArchive:
    archive = YearlyArchive(spark, scratch_folder(spark, "archive"), CLEAN_PROPERTIES)
    archive.write(dated_victims(load_clean_victims(spark, data_dir)))
    return archive
