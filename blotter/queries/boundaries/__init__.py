"""Boundary layer queries: labels, measurements, adjacency, crosswalks and simplification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import boundaries
from blotter.sources.tables import read_table


def boundary_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boundary feature with its cleaned label, and its size and bounds in feet."""
    layers = boundaries.boundary_layers(read_table(spark, data_dir, "boundaries"))
    return boundaries.measure_boundaries(layers)


def area_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent areas within each layer and the length of their shared border."""
    return boundaries.adjacent_areas(read_table(spark, data_dir, "boundaries"))


def area_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a neighborhood-to-police-district crosswalk for apportioning metrics between them."""
    overlaps = boundaries.crosswalk(
        read_table(spark, data_dir, "boundaries"), "neighborhood", "police_district"
    )
    return overlaps.withColumnsRenamed(
        {"from_id": "neighborhood_id", "to_id": "district_id"}
    )


def boundary_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boundary vertices simplified with a 50-foot tolerance to reduce map size."""
    return boundaries.simplified_vertices(read_table(spark, data_dir, "boundaries"))
