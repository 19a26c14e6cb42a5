"""Hot spot queries: shooting concentration by block and neighborhood, and point patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import hot_spots, point_patterns
from blotter.plans.boundaries import layer_areas
from blotter.plans.locations import repair_locations, with_areas, with_areas_and_street
from blotter.plans.outbreaks import scan_outbreaks
from blotter.plans.streets import named_segments
from blotter.queries.inputs import (
    load_clean_victims,
    load_victims_in_city,
    load_location_inputs,
)


def block_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank street blocks by victim count within each year."""
    enriched_victims = with_areas_and_street(
        *load_location_inputs(spark, data_dir, "incident_at", "fatal")
    )
    ranked = hot_spots.rank_blocks(hot_spots.block_years(enriched_victims))
    return ranked.selectExpr(
        "year", "string(segment_id) AS segment_id", "* EXCEPT (year, segment_id)"
    )


def block_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of victims across street blocks for each year."""
    victims, gazetteer = load_location_inputs(spark, data_dir, "incident_at", "fatal")
    counts = hot_spots.block_years(with_areas_and_street(victims, gazetteer))
    return hot_spots.concentration(counts, gazetteer.blocks.table)


def hot_block_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network distance from each street segment to the nearest hot spot block."""
    victims, gazetteer = load_location_inputs(spark, data_dir)
    network = gazetteer.sources["street_network"]
    segments = named_segments(network, gazetteer.sources["street_centerlines"])
    return hot_spots.distance_to_hot_blocks(
        with_areas_and_street(victims, gazetteer), segments, network
    )


def neighborhood_hot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighborhood's hot spot score from its own and its neighbors' victim counts."""
    victims, gazetteer = load_location_inputs(spark, data_dir)
    return hot_spots.neighborhood_scores(
        with_areas(victims, gazetteer), gazetteer.sources["boundaries"]
    )


def victims_per_street_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute victims per street mile for each neighborhood."""
    victims, gazetteer = load_location_inputs(spark, data_dir)
    areas = layer_areas(gazetteer.sources["boundaries"], "neighborhood")
    located_victims = repair_locations(victims, gazetteer)
    return hot_spots.victims_per_mile(
        located_victims, areas, gazetteer.sources["street_network"]
    )


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victims and deaths per web map tile at zoom levels 8 to 18."""
    return point_patterns.tile_counts(load_victims_in_city(spark, data_dir))


def density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed victim density surface on a 200-foot grid."""
    return point_patterns.heat_map(load_victims_in_city(spark, data_dir))


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shootings within 400 feet of each incident in the preceding two weeks."""
    return point_patterns.near_repeats(
        point_patterns.incident_points(load_victims_in_city(spark, data_dir))
    )


def victim_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each victim's role in density-based clusters, ignoring block and area boundaries."""
    return point_patterns.cluster_victims(load_victims_in_city(spark, data_dir))


def space_time_cluster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find space-time clusters with significantly more incidents than their historical baseline."""
    return scan_outbreaks(
        point_patterns.incident_points(load_victims_in_city(spark, data_dir))
    )


def frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely default geocodes: coordinates with an unusually high share of all victims."""
    location_counts = point_patterns.frequent_places(
        load_clean_victims(spark, data_dir)
    )
    return location_counts.withColumnRenamed("n_victims", "approx_victims")
