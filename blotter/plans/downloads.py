"""Parsing an earlier download of the victim data and comparing it with a newer one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions.geometry import point
from blotter.operators.ordering import first_per_key
from blotter.schemas import DOWNLOAD_PROPERTIES
from blotter.sources.geojson import POINT_GEOMETRY, explode_features, parse_documents

# The raw columns compared to detect changes to a victim between two downloads.
RAW_VALUES = [*(name for name in DOWNLOAD_PROPERTIES if name != "cartodb_id"), "x", "y"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each downloaded page into `features`, which is null for a malformed page."""
    return parse_documents(pages, "geojson", DOWNLOAD_PROPERTIES)


def downloaded_victims(pages: DataFrame) -> DataFrame:
    """Explode `parse_pages` output to one row per feature, with raw properties and `x, y` in degrees."""
    return explode_features(pages, ["page_id"]).selectExpr(
        "* EXCEPT (geometry)", f"{POINT_GEOMETRY}.x AS x", f"{POINT_GEOMETRY}.y AS y"
    )


def deduplicate_victims(features: DataFrame) -> DataFrame:
    """Return one row of `RAW_VALUES` per victim, keeping the first fetched if pages overlap."""
    features_with_id = features.filter("cartodb_id IS NOT NULL")
    deduplicated = first_per_key(
        features_with_id, ["cartodb_id"], ["page_id", "feature_no"]
    )
    return deduplicated.select("cartodb_id", *RAW_VALUES)


def raw_values(raw_victims: DataFrame) -> DataFrame:
    """Select the id and `RAW_VALUES` columns from the raw victim table."""
    return raw_victims.select("*", "geom.x", "geom.y").select("cartodb_id", *RAW_VALUES)


def as_raw_victims(df: DataFrame) -> DataFrame:
    """Convert rows with `RAW_VALUES` to the schema that the cleaning step expects."""
    return df.selectExpr("* EXCEPT (x, y)", f"{point('x', 'y')} AS geom")


def diff_victims(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the victims that were `added`, `removed` or `changed`, with the changed field names."""
    changed_fields = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in RAW_VALUES
    )
    return (
        _join_old_and_new(old, new)
        .filter("NOT old <=> new")
        .selectExpr(
            "cartodb_id",
            "IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'changed')) AS change",
            f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_fields})) AS changed_fields",
        )
    )


def revised_victims(stored: DataFrame, download: DataFrame) -> DataFrame:
    """Return the inserts, updates and soft deletes that a full download makes to the stored victims.

    Each change increments the row's `revision`. A deleted victim is marked `withdrawn` and keeps
    the last known values, and one that reappears gets another revision.
    """
    return (
        _join_old_and_new(stored, download)
        .filter("NOT IF(withdrawn, NULL, old) <=> new")
        .selectExpr("*", "coalesce(new, old) AS current")
        .selectExpr(
            "cartodb_id",
            "current.*",
            "coalesce(revision, 0) + 1 AS revision",
            "new IS NULL AS withdrawn",
        )
    )


def _join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    value_columns = ", ".join(RAW_VALUES)
    return old.selectExpr(
        f"* EXCEPT ({value_columns})", f"struct({value_columns}) AS old"
    ).join(
        new.selectExpr("cartodb_id", f"struct({value_columns}) AS new"),
        "cartodb_id",
        "full",
    )
