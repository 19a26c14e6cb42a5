"""Check connected components, shortest paths, clustering and sessions against reference results."""

from __future__ import annotations

import random
from itertools import pairwise, product
from pathlib import Path

import pytest

from blotter.operators.clustering import density_clusters
from blotter.operators.components import connected_components, group_by_shared_values
from blotter.operators.sessions import with_session_start
from blotter.operators.shortest_paths import distance_from_sources
from tests import brute_force
from tests.builders import parse_timestamp, make_df, collect_sorted_rows


@pytest.mark.parametrize("links_per_task", [150, 100_000])
def test_connected_components_handle_long_chains_and_high_degree_node(
    spark, links_per_task
):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(600), 600)),
        *pairwise(range(1000, 1300)),
        *((-(2**40), neighbor) for neighbor in range(2000, 2400)),
        *((rng.randrange(3000, 3200), rng.randrange(3200, 3400)) for _ in range(150)),
        (5000, 5001),
        (5001, 5000),
    ]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, (9000, 9000)]), links_per_task
    )
    labeled_df = components_df.selectExpr(
        "node", "min(node) OVER (PARTITION BY component)"
    )
    expected = brute_force.lowest_connected(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(labeled_df) == sorted(expected.items())


def test_group_by_shared_values_does_not_match_nulls(spark, either_way):
    rows = [(3, "a"), (2, "a"), (2, "b"), (2, "b"), (4, "b"), (5, None), (6, None)]
    groups_df = group_by_shared_values(
        make_df(spark, "id bigint, v string", rows), "id", ["v"]
    )
    assert collect_sorted_rows(groups_df) == [
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
        (5, 5, 1),
        (6, 6, 1),
    ]


@pytest.mark.parametrize("links_per_tile", [40, 100_000])
def test_shortest_paths_cross_tile_boundaries(spark, links_per_tile):
    rng = random.Random(4)
    nodes = product(range(0, 4800, 400), repeat=2)
    grid = [((x, y), end) for x, y in nodes for end in ((x + 400, y), (x, y + 400))]
    edges = [(a, b, rng.uniform(400, 900)) for a, b in grid if rng.random() < 0.7]
    edges += [((-9, -9), (-9, -9), 0.0), ((-5, -5), (-6, -6), 2.0)]
    source_ids = {3, 150}
    rows = [
        (n, *a, *b, length, n in source_ids) for n, (a, b, length) in enumerate(edges)
    ]
    schema = """id bigint, x1 double, y1 double, x2 double, y2 double,
        length double, is_source boolean"""
    distances_df = distance_from_sources(
        make_df(spark, schema, rows), "id", links_per_tile
    )
    node_distances = brute_force.shortest_path_distances(
        edges, [end for n in source_ids for end in edges[n][:2]]
    )
    expected = [
        min(node_distances[a], node_distances[b]) if a in node_distances else None
        for a, b, _ in edges
    ]
    assert collect_sorted_rows(distances_df) == list(enumerate(expected))


def test_multi_tile_shortest_paths_are_materialized_as_single_table(spark):
    edges_df = spark.range(3).selectExpr(
        *("id", "id * 400D AS x1", "0D AS y1", "(id + 1) * 400D AS x2", "0D AS y2"),
        *("400D AS length", "id = 0 AS is_source"),
    )
    distances_df = distance_from_sources(edges_df, "id", links_per_tile=1)
    assert collect_sorted_rows(distances_df) == [(0, 0.0), (1, 0.0), (2, 400.0)]
    assert len({Path(file).parent for file in distances_df.inputFiles()}) == 1


@pytest.mark.parametrize("comparisons", [0, 10_000])
def test_density_clusters_match_brute_force(spark, comparisons):
    rng = random.Random(6)
    sparse_points = [
        (rng.randrange(-1500, 1500, 20), rng.randrange(-1500, 1500, 20))
        for _ in range(500)
    ]
    dense_points = [
        (x + rng.randrange(60), rng.randrange(60))
        for x in (3000, 3256, 3517)
        for _ in range(90)
    ]
    weights = {
        point: rng.choice([1, 1, 2, 3]) for point in [*sparse_points, *dense_points]
    }
    weights |= {(9000, 0): 15, (9200, 0): 1, (9400, 0): 1, (9601, 0): 14}
    ids = dict(zip(weights, rng.sample(range(10_000), len(weights))))
    rows = [(*point, weights[point], ids[point]) for point in weights]
    points_df = make_df(
        spark, "x double, y double, weight bigint, place_id bigint", rows
    )
    expected = brute_force.density_clusters(weights, ids, 200, 15)
    actual = collect_sorted_rows(density_clusters(points_df, 200, 15, comparisons))
    assert actual == [(*point, *expected[point]) for point in sorted(expected)]


def test_gap_equal_to_timeout_continues_session(spark):
    times = [
        "2024-03-05 10:00:00",
        "2024-03-12 10:00:00",
        "2024-03-19 10:00:01",
        "2024-03-19 23:00:00",
    ]
    events_df = make_df(
        spark, "k int, t timestamp_ntz", [(1, parse_timestamp(time)) for time in times]
    )
    session_starts = collect_sorted_rows(
        with_session_start(events_df, "k", "t", 168), "start_at"
    )
    assert session_starts == [
        (parse_timestamp(times[start_index]),) for start_index in (0, 0, 2, 2)
    ]
