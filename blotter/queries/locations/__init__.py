"""Victim location queries: projection, backfill, containing areas and nearest street blocks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.projection import projected_xy_columns
from blotter.plans import locations
from blotter.plans.streets import BLOCK_KEY
from blotter.queries.inputs import load_clean_victims, load_location_inputs
from blotter.schemas import LAYERS
from blotter.sources.tables import Sources
from blotter.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_DISTANCE_FT = "round(distance, 3) AS distance_ft"


def victim_points_feet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each victim's original coordinates to planar feet, or null if they are invalid."""
    points = load_clean_victims(spark, data_dir).selectExpr(
        "cartodb_id", *projected_xy_columns()
    )
    return points.toDF("cartodb_id", "x_ft", "y_ft")


def city_limits_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag victims inside the city and null out the coordinates of the rest, keeping all rows."""
    victims, gazetteer = load_location_inputs(spark, data_dir, "cartodb_id")
    masked, metrics = materialize_with_metrics(
        locations.mask_outside_city(victims.drop("dc_key"), gazetteer.city),
        outside="count_if(NOT inside)",
    )
    log.info("%(outside)d victims are not inside the city", metrics)
    return masked


def fallback_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crime reports that could backfill a location for victims with no point in the city."""
    victims, gazetteer = load_location_inputs(spark, data_dir)
    masked = locations.mask_outside_city(victims, gazetteer.city)
    reports = locations.fallback_reports(masked, gazetteer.sources["crime_incidents"])
    return reports.select("objectid", "dc_key", "lon", "lat").distinct()


def location_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return victim coordinates, backfilling missing ones from the incident's crime report."""
    repaired = locations.repair_locations(
        *load_location_inputs(spark, data_dir, "cartodb_id")
    )
    return repaired.select("cartodb_id", "source", "lon", "lat")


def point_in_polygon_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crime report to every boundary feature that contains it, exposing overlaps."""
    sources = Sources(spark, data_dir)
    return locations.reports_in_areas(sources["crime_incidents"], sources["boundaries"])


def blocks_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each victim inside the city to every street block less than 200 feet away."""
    pairs = locations.blocks_nearby(
        *load_location_inputs(spark, data_dir, "cartodb_id")
    )
    return pairs.selectExpr("cartodb_id", "segment_id", _DISTANCE_FT)


def nearest_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each located victim's nearest street block, with no distance or block length limit."""
    victims, gazetteer = load_location_inputs(spark, data_dir, "cartodb_id")
    enriched_victims = locations.with_areas_and_street(
        victims, gazetteer, long_blocks=True
    )
    return enriched_victims.filter("segment_id IS NOT NULL").selectExpr(
        "cartodb_id", "segment_id", *BLOCK_KEY, "length_ft", _DISTANCE_FT
    )


def far_from_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit geocoding: find the nearest block for raw points that have none within 200 feet."""
    off_street_victims = locations.find_off_street_victims(
        *load_location_inputs(spark, data_dir, "cartodb_id")
    )
    return off_street_victims.selectExpr("cartodb_id", "segment_id", _DISTANCE_FT)


def victim_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each victim's street block; null if there is no location or the block is too long."""
    enriched_victims = locations.with_areas_and_street(
        *load_location_inputs(spark, data_dir, "cartodb_id")
    )
    return enriched_victims.selectExpr(
        "cartodb_id", "string(segment_id) AS segment_id", *BLOCK_KEY
    )
