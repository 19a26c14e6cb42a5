"""Shooting hot spot analysis by street block and neighborhood."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions import geometry
from blotter.functions.projection import projected_xy_columns
from blotter.functions.sql import named_exprs
from blotter.operators.containment import AreaIndex
from blotter.operators.joins import lookup_join
from blotter.operators.overlay import length_inside
from blotter.operators.sessions import with_session_start
from blotter.operators.shortest_paths import distance_from_sources
from blotter.plans.boundaries import adjacent_areas
from blotter.plans.streets import BLOCK_KEY, IS_SHORT
from blotter.plans.summaries import COUNTS
from blotter.plans.victims import dated_victims
from blotter.session import run_concurrently
from blotter.storage.scratch import materialize, materialize_if_large

# Minimum victim count, across all years, for a block to be a hot spot.
HOT_BLOCK_VICTIMS = 40
# Session gap: consecutive shootings on a block at most a week apart belong to the same burst.
BURST_GAP_HOURS = 168
IS_BURST = "n_incidents >= 2"
FEET_PER_MILE = 5280


def block_years(located_victims: DataFrame) -> DataFrame:
    """Count victims, deaths and incidents per year and street block."""
    return (
        dated_victims(located_victims)
        .filter("segment_id IS NOT NULL")
        .groupBy("year", "segment_id", *BLOCK_KEY)
        .agg(*named_exprs(**COUNTS, n_incidents="count(DISTINCT dc_key)"))
    )


def rank_blocks(counts: DataFrame) -> DataFrame:
    """Add `year_rank` to the output of `block_years`. Tied blocks share a rank."""
    counts = materialize(counts)
    ranks = _count_histogram(counts).selectExpr(
        "year", "n_victims", "ahead + 1 AS year_rank"
    )
    ranked = lookup_join(counts, ranks, ["year", "n_victims"], "inner")
    return ranked.select(*counts.columns, "year_rank")


def concentration(counts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute each year's Gini index and the number of blocks that account for half its victims.

    `counts` is the output of `block_years`. The population is every block that can be assigned a
    victim, including those with none. Each block's count is added once per lower-ranked block and
    subtracted once per higher-ranked block, which sums all pairwise differences without a self-join.
    """
    victims_to_half = (
        "sum(n_victims * blocks) OVER (PARTITION BY year) / 2 - victims_ahead"
    )
    blocks_below = "population - ahead - blocks"
    return (
        _count_histogram(counts)
        .withColumn(
            "population", blocks.filter(IS_SHORT).selectExpr("count(*)").scalar()
        )
        .selectExpr(
            "*",
            f"least(greatest(ceil(({victims_to_half}) / n_victims), 0), blocks) AS needed",
        )
        .groupBy("year")
        .agg(
            *named_exprs(
                n_victims="sum(n_victims * blocks)",
                blocks_hit="sum(blocks)",
                blocks_for_half="sum(needed)",
                gini=f"""sum(n_victims * blocks * (({blocks_below} - ahead) / population))
                    / sum(n_victims * blocks)""",
            )
        )
    )


def sessionize_shootings(
    events: DataFrame, gap_hours: float = BURST_GAP_HOURS
) -> DataFrame:
    """Group each block's shootings into sessions, splitting on gaps longer than `gap_hours`.

    `events` must have `segment_id, incident_at, dc_key`. Sessions that satisfy `IS_BURST` are bursts.
    """
    return (
        with_session_start(events, "segment_id", "incident_at", gap_hours)
        .groupBy("segment_id", "start_at")
        .agg(
            *named_exprs(
                end_at="max(incident_at)",
                n_victims="count(*)",
                n_incidents="count(DISTINCT dc_key)",
            )
        )
    )


def distance_to_hot_blocks(
    located_victims: DataFrame,
    directory: DataFrame,
    network: DataFrame,
    min_victims: int = HOT_BLOCK_VICTIMS,
) -> DataFrame:
    """Compute the shortest-path distance from each network line to the nearest hot block."""
    hot_blocks = (
        located_victims.groupBy(*BLOCK_KEY)
        .count()
        .filter(f"count >= {int(min_victims)}")
    )
    sources = (
        lookup_join(directory, hot_blocks, BLOCK_KEY, "left_semi")
        .selectExpr("network_id AS objectid", "true AS is_source")
        .distinct()
    )
    edges = (
        network.filter("geom IS NOT NULL")
        .selectExpr(
            "objectid",
            "geom[0].x AS x1",
            "geom[0].y AS y1",
            "element_at(geom, -1).x AS x2",
            "element_at(geom, -1).y AS y2",
            f"{geometry.line_length('geom')} AS length",
        )
        .join(sources, "objectid", "left")
        .fillna({"is_source": False})
    )
    return distance_from_sources(edges, "objectid").withColumnRenamed(
        "distance", "distance_ft"
    )


def neighborhood_scores(located_victims: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* z-score over each neighborhood and those adjacent to it."""
    features = boundaries.filter("layer = 'neighborhood' AND raw_label IS NOT NULL")
    counts, adjacent_pairs = run_concurrently(
        located_victims.sparkSession,
        lambda: materialize(
            features.selectExpr("raw_label AS neighborhood")
            .distinct()
            .join(
                located_victims.groupBy("neighborhood").count(), "neighborhood", "left"
            )
            .selectExpr("neighborhood", "coalesce(count, 0) AS n_victims")
        ),
        lambda: _adjacent_labels(features),
    )
    self_pairs = counts.selectExpr("neighborhood AS zone", "neighborhood")
    zone_members = materialize_if_large(
        adjacent_pairs.unionByName(self_pairs).distinct()
    )
    city_stats = "named_struct('n', count(*), 'mean', avg(n_victims), 'spread', stddev_pop(n_victims))"
    std_error = "city.spread * sqrt(try_divide(double(zone_size) * (city.n - zone_size), city.n - 1))"
    return (
        lookup_join(zone_members, counts, ["neighborhood"], "inner")
        .groupBy("zone")
        .agg(
            *named_exprs(
                n_victims="sum(IF(neighborhood = zone, n_victims, 0))",
                zone_size="int(count(*))",
                zone_victims="sum(n_victims)",
            )
        )
        .withColumn("city", counts.selectExpr(city_stats).scalar())
        .selectExpr(
            "zone AS neighborhood",
            "* EXCEPT (zone, city)",
            f"try_divide(zone_victims - zone_size * city.mean, {std_error}) AS z_score",
        )
    )


def victims_per_mile(
    located_victims: DataFrame, areas: DataFrame, network: DataFrame
) -> DataFrame:
    """Compute victims per street mile for each projected area.

    Where areas overlap, victims and streets count toward every area that contains them.
    """
    index = AreaIndex(areas)
    street_lengths = length_inside(network, areas, "feature_id", index)
    locations = (
        located_victims.groupBy("lon", "lat")
        .count()
        .dropna()
        .selectExpr("count", *projected_xy_columns())
    )
    matches = index.containing(materialize_if_large(locations))
    victim_counts = matches.groupBy("feature_id").agg(
        *named_exprs(n_victims="sum(count)")
    )
    return (
        areas.select("feature_id", "label")
        .join(street_lengths, "feature_id", "left")
        .join(victim_counts, "feature_id", "left")
        .selectExpr(
            "feature_id",
            "label",
            f"coalesce(length, 0) / {FEET_PER_MILE} AS street_miles",
            "coalesce(n_victims, 0) AS n_victims",
        )
        .selectExpr("*", "try_divide(n_victims, street_miles) AS per_mile")
    )


def _count_histogram(counts: DataFrame) -> DataFrame:
    """Count `blocks` per year and victim count, with block and victim totals for all higher counts.

    A year with N victims has fewer than sqrt(2 N) distinct counts, so window partitions stay small.
    """
    window = "OVER (PARTITION BY year ORDER BY n_victims DESC)"
    return (
        counts.groupBy("year", "n_victims")
        .agg(*named_exprs(blocks="count(*)"))
        .selectExpr(
            "*",
            f"sum(blocks) {window} - blocks AS ahead",
            f"sum(n_victims * blocks) {window} - n_victims * blocks AS victims_ahead",
        )
    )


def _adjacent_labels(features: DataFrame) -> DataFrame:
    """Return the labels of adjacent features as `zone, neighborhood` pairs, in both directions."""
    pairs = adjacent_areas(features)
    for side in "ab":
        labels = features.selectExpr(
            f"feature_id AS feature_{side}", f"raw_label AS {side}"
        )
        pairs = pairs.join(labels, f"feature_{side}")
    return pairs.selectExpr("stack(2, a, b, b, a) AS (zone, neighborhood)")
