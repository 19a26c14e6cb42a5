"""Load GeoJSON downloads and merge them into the stored victim table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.jobs.outputs import Outputs
from blotter.plans.downloads import downloaded_victims, revised_victims, parse_pages
from blotter.storage.scratch import materialize


def load_download(pages_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Return the victims from a download's valid pages, and quarantine malformed pages in full."""
    parsed_df = materialize(
        parse_pages(pages_df).selectExpr(
            "page_id", "features", "IF(features IS NULL, geojson, NULL) AS geojson"
        )
    )
    outputs.unreadable_pages.replace(parsed_df.filter("features IS NULL"))
    return downloaded_victims(parsed_df)


def merge_download(snapshot_df: DataFrame, outputs: Outputs) -> None:
    """Atomically apply the inserts, updates and soft deletes from a full download.

    `snapshot_df` has one row of raw values per victim id. The first download initializes the table.
    """
    table = outputs.stored_victims
    if table.exists():
        table.upsert(revised_victims(table.read(), snapshot_df))
    else:
        table.replace(
            snapshot_df.selectExpr("*", "1 AS revision", "false AS withdrawn")
        )
