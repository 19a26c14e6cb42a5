"""Paths and schemas of the datasets in an output folder."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from blotter.schemas import (
    DOWNLOAD_PROPERTIES,
    LINE,
    PUBLISHED_PROPERTIES,
    SOURCE_SCHEMAS,
)
from blotter.storage.archive import YearlyArchive
from blotter.storage.files import qualify_path, replace_file
from blotter.storage.scratch import scratch_folder
from blotter.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

_SNAPSHOT_SCHEMA = "snapshot_id bigint, agency_id bigint, fetched_at timestamp_ntz"
_CENTERLINE_SCHEMA = "seg_id bigint, stname string, l_f_add bigint"
_BURST_SCHEMA = (
    "segment_id bigint, start_at timestamp_ntz, end_at timestamp_ntz, n_victims bigint, "
    "n_incidents bigint"
)
_DELIVERY_SCHEMA = "delivered_at timestamp_ntz, bundle string, record_no int"


def _columns(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


_VICTIM_SCHEMA = (
    f"cartodb_id bigint, {_columns(PUBLISHED_PROPERTIES)}, lon double, lat double"
)
_INVALID_VICTIM_SCHEMA = f"{_VICTIM_SCHEMA}, violations array<struct<field:string,rule:string,bad_value:string>>"


class Outputs:
    """Catalog of the datasets in an output folder. Each dataset is created on first write."""

    def __init__(self, spark: SparkSession, folder: str, partitioned: bool = False):
        """Set `partitioned` to use a partitioned layout when creating a new victim archive."""
        self.spark = spark
        self.folder = qualify_path(spark, folder)

        self.archive = YearlyArchive(
            spark, self.path("victims"), PUBLISHED_PROPERTIES, partitioned
        )
        self.invalid_victims = self._table("quarantine/victims", _INVALID_VICTIM_SCHEMA)
        self.cumulative_victims = self._table(
            "cumulative_victims",
            "day date, n_victims bigint, cumulative_victims bigint, cumulative_fatal bigint",
        )
        self.stored_victims = self._table(
            "stored_victims",
            f"{_columns(DOWNLOAD_PROPERTIES)}, x double, y double, revision int, withdrawn boolean",
            keys=["cartodb_id"],
        )
        self.unreadable_pages = self._table(
            "quarantine/downloads", SOURCE_SCHEMAS["prior_download"]
        )
        self.incident_sketches = self._table(
            "incident_sketches",
            "agency_id bigint, year int, n_victims bigint, incidents binary",
        )

        self.history = self._table(
            "homicide_totals_daily",
            "agency_id bigint, date string, total bigint, snapshot_id bigint",
            keys=["agency_id", "date"],
            bucket_by="agency_id",
            format="csv",
            options={"header": "true"},
        )
        self.incomplete_history = self._table(
            "quarantine/daily_totals", SOURCE_SCHEMAS["daily_totals"]
        )
        self.snapshot_decisions = self._table(
            "snapshot_decisions",
            f"{_SNAPSHOT_SCHEMA}, as_of timestamp_ntz, total bigint, refusal string",
            keys=["agency_id", "snapshot_id"],
            bucket_by="agency_id",
        )
        self.saved_pages = self._table("saved_pages", SOURCE_SCHEMAS["stats_pages"])

        self.blocks = self._table(
            "street_blocks/blocks",
            "street_name string, block_number bigint, segment_id bigint, n_segments bigint, "
            "length_ft double, line_ft double, "
            "min_x double, min_y double, max_x double, max_y double",
        )
        self.block_lines = self._table(
            "street_blocks/lines", f"segment_id bigint, geom {LINE}"
        )
        self.delivered_segments = self._table(
            "delivered_segments",
            f"{_DELIVERY_SCHEMA}, {_CENTERLINE_SCHEMA}, lines array<{LINE}>",
        )
        self.damaged_bundles = self._table(
            "quarantine/bundles", "bundle string, problem string"
        )
        self.centerlines = self._table(
            "centerlines", f"{_CENTERLINE_SCHEMA}, {_DELIVERY_SCHEMA}", keys=["seg_id"]
        )

        # Court records are written as raw JSON lines and read back with an explicit schema.
        self.court_record_lines = self._table(
            "court_records", "value string", format="text"
        )
        self.court_records = self._table(
            "court_records",
            f"dc_key string, chunk int, {SOURCE_SCHEMAS['court_records']}",
            format="json",
        )
        self.dockets = self._table(
            "dockets",
            "dc_number string, docket_number string, case_status string, filing_date string, "
            "case_notes string, first_seen timestamp_ntz, last_seen timestamp_ntz",
            keys=["dc_number", "docket_number"],
            bucket_by="dc_number",
        )
        self.keyless_court_records = self._table(
            "quarantine/court_records", SOURCE_SCHEMAS["court_records"]
        )

        self.streamed_victims = self._table(
            "live/victims", f"{_VICTIM_SCHEMA}, year int", partition_by=["year"]
        )
        self.invalid_streamed_victims = self._table(
            "quarantine/live_victims", _INVALID_VICTIM_SCHEMA
        )
        self.daily_counts = self._table(
            "live/daily_counts",
            "agency_id bigint, day date, n_victims bigint, n_fatal bigint, n_late bigint",
            keys=["agency_id", "day"],
        )
        self.known_cases = self._table(
            "live/known_cases",
            "dc_key string, first_fetched timestamp_ntz",
            keys=["dc_key"],
            bucket_by="dc_key",
        )
        self.court_flags = self._table(
            "live/court_flags",
            "cartodb_id bigint, dc_key string, loaded_at timestamp_ntz, has_court_case boolean, "
            "known_at timestamp_ntz",
            keys=["cartodb_id", "dc_key"],
            bucket_by="dc_key",
        )
        self.lookup_queue = self._table(
            "live/lookup_queue",
            "dc_key string, cartodb_id bigint, agency_id bigint, queued_at timestamp_ntz",
            bucket_by="dc_key",
        )
        self.block_events = self._table(
            "live/block_events",
            "segment_id bigint, incident_at timestamp_ntz, dc_key string, year int",
            partition_by=["year"],
            bucket_by="segment_id",
        )
        burst_table_kwargs = {
            "schema": _BURST_SCHEMA,
            "keys": ["segment_id", "start_at"],
        }
        self.block_spells = self._table(
            "live/block_spells", **burst_table_kwargs, bucket_by="segment_id"
        )
        self.block_bursts = self._table("live/block_bursts", **burst_table_kwargs)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Outputs:
        """Return an instance backed by an empty folder in the shared scratch space."""
        return cls(spark, scratch_folder(spark, "output"))

    def path(self, name: str) -> str:
        """Return the qualified path of a file or folder inside the output folder."""
        return f"{self.folder}/{name}"

    def report(self, name: str, metrics: Mapping) -> None:
        """Log a run's metrics and write them to `reports/<name>.json`."""
        log.info("%s: %s", name, metrics)
        replace_file(
            self.path(f"reports/{name}.json"), [json.dumps(metrics, indent=2).encode()]
        )

    def _table(self, name: str, schema: str, **table_kwargs) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), schema, **table_kwargs)
