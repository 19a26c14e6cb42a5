"""Freshness metadata that tells the dashboard when each dataset was last refreshed."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from blotter.functions.sql import named_exprs, is_in, text
from blotter.jobs.outputs import Outputs
from blotter.sinks.documents import write_files
from blotter.sources.landed import read_dataset_meta
from blotter.sources.tables import Sources
from blotter.storage.files import find_files

# File name, keys and timestamp format that the dashboard expects.
META_FILE = "meta.json"
HOMICIDES_KEY = "last_updated_homicides"
SHOOTINGS_KEY = "last_updated_shootings"
LEGACY_KEY = "last_updated"
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def update_freshness(
    sources: Sources, outputs: Outputs, keys: Iterable[str], started_at: datetime
) -> None:
    """Set `keys` to the run's start time, drop the legacy key and preserve all other entries.

    The metadata has one entry per dataset and is initialized from the `dataset_meta` source table.
    """
    keys = list(keys)
    meta_paths = find_files(outputs.spark, outputs.folder, META_FILE)
    existing_df = read_freshness(outputs) if meta_paths else sources["dataset_meta"]
    updated_entries = ", ".join(
        f"{text(key)}, {text(started_at.strftime(TIME_FORMAT))}" for key in keys
    )
    retained_map = (
        "map_from_entries(sort_array(collect_list(struct(meta_key, meta_value))))"
    )
    meta_df = existing_df.filter(f"NOT {is_in('meta_key', [LEGACY_KEY, *keys])}").agg(
        *named_exprs(
            name=text(META_FILE),
            content=f"to_json(map_concat({retained_map}, map({updated_entries})))",
        )
    )
    write_files(meta_df, outputs.folder)


def read_freshness(outputs: Outputs) -> DataFrame:
    """Read the stored freshness metadata as `meta_key, meta_value` rows."""
    return read_dataset_meta(outputs.spark, outputs.path(META_FILE))
