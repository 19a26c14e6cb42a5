"""Ingest landed files into source tables."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from blotter.sources.landed import READERS, STREET_TABLES
from blotter.sources.shapefile import decode_bundles, read_bundle_files
from blotter.sources.tables import table_path
from blotter.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)


def import_table(
    spark: SparkSession, table: str, path: str, sources_folder: str
) -> None:
    """Create a source table from the files at `path`. The table must not already exist.

    Shapefile bundles that are corrupt or have an unknown encoding or coordinate system are
    skipped and recorded with the reason in `quarantine/<table>.parquet`.
    """
    target_path = table_path(sources_folder, table)
    if table not in STREET_TABLES:
        READERS[table](spark, path).write.parquet(target_path)
        return
    bundles = decode_bundles(read_bundle_files(spark, path))
    records, metrics = materialize_with_metrics(bundles, problems="count(problem)")
    STREET_TABLES[table](records.filter("problem IS NULL")).write.parquet(target_path)
    if metrics["problems"]:
        log.warning("%(problems)d bundles are set aside", metrics)
        rejected = records.filter("problem IS NOT NULL").select("bundle", "problem")
        rejected.write.parquet(
            table_path(f"{sources_folder}/quarantine", table), mode="append"
        )
