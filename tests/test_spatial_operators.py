"""Compare spatial operators with brute force, using integer coordinates so ties are exact."""

from __future__ import annotations

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest

from blotter.operators import proximity, tiling
from blotter.operators.containment import AreaIndex, Region
from blotter.operators.lines import simplify_ring_indices, merge_runs
from blotter.operators.overlay import length_inside, overlap_areas
from blotter.operators.proximity import LineIndex
from blotter.operators.recent_nearby import count_recent_nearby
from blotter.schemas import AREA, LINE
from tests import brute_force
from tests.brute_force import distance_to_line, random_star_ring, is_strictly_inside
from tests.builders import make_df, collect_sorted_rows, override_conf, make_square

AREA_SCHEMA = f"feature_id bigint, layer string, label string, geom {AREA}"
LINE_SCHEMA = f"id bigint, geom {LINE}"
POINT_SCHEMA = "x double, y double"
GRID_POINTS = list(product(range(-40, 41, 2), repeat=2))


def make_areas() -> list[tuple]:
    rng = random.Random(5)
    shapes = [
        [[make_square(0, 0, 20), make_square(0, 0, 10)], [make_square(0, 0, 4)]],
        [[make_square(30, 0, 10)]],
        [[make_square(30, 0, 10)]],
        [[[(-400, -380), (400, -380), (0, 20), (-400, -380)]]],
        *(
            [[random_star_ring(rng, x, y, 20), make_square(x, y, 4)]]
            for x, y in product((-20, 0, 22), repeat=2)
        ),
    ]
    area_rows = [
        (n, "ab"[n % 2], None if n == 2 else f"#{n}", shape)
        for n, shape in enumerate(shapes)
    ]
    return [*area_rows, (99, "a", "no shape", None)]


def make_lines() -> list[tuple]:
    rng = random.Random(7)

    def jitter_point(x, y):
        return x + 2 * rng.randint(-4, 4), y + 2 * rng.randint(-4, 4)

    polylines = [
        [start, jitter_point(*start), jitter_point(*start)]
        for start in rng.sample(GRID_POINTS, 30)
    ]
    edge_cases = [
        [(4, 4), (4, 4)],
        [(-900, -700), (800, 900)],
        [(20, -20), (20, 30)],
        polylines[0],
    ]
    return [(i // 2, line) for i, line in enumerate(polylines + edge_cases)]


def find_containing_areas(point) -> list[tuple]:
    return [
        area for area in make_areas() if area[3] and is_strictly_inside(point, area[3])
    ]


@pytest.mark.parametrize("tile_size", [16.0, 1000.0])
def test_containment_matches_brute_force(spark, either_way, tile_size):
    index = AreaIndex(make_df(spark, AREA_SCHEMA, make_areas()), tile_size)
    points_df = make_df(spark, POINT_SCHEMA, GRID_POINTS)
    expected_matches, expected_labels = [], []
    for point in GRID_POINTS:
        by_layer = [
            [area for area in find_containing_areas(point) if area[1] == layer]
            for layer in "abc"
        ]
        expected_matches += [
            (*point, a[0], a[1], len(hits), hits[0][0])
            for hits in by_layer
            for a in hits
        ]
        expected_labels.append(
            (*point, *(hits[0][2] if hits else None for hits in by_layer))
        )
    columns = ["x", "y", "feature_id", "layer", "n_matches", "first_id"]
    assert collect_sorted_rows(index.containing(points_df), *columns) == sorted(
        expected_matches
    )
    assert (
        collect_sorted_rows(index.label(points_df, ["a", "b", "c"])) == expected_labels
    )


@pytest.mark.parametrize("most_edges", [3, 1000])
def test_region_results_match_for_broadcast_and_join_strategies(spark, most_edges):
    region = Region(
        make_df(spark, AREA_SCHEMA, make_areas()).select("feature_id", "geom"),
        most_edges,
    )
    points_df = make_df(
        spark, POINT_SCHEMA, [(None, None), *GRID_POINTS, GRID_POINTS[-1]]
    )
    expected = [
        (*point, bool(find_containing_areas(point)))
        for point in [*GRID_POINTS, GRID_POINTS[-1]]
    ]
    assert collect_sorted_rows(region.flag(points_df)) == [
        (None, None, False),
        *expected,
    ]
    assert collect_sorted_rows(region.keep(points_df)) == [
        (x, y) for x, y, is_inside in expected if is_inside
    ]


def line_distances(point) -> dict:
    distances = {}
    for line_id, line in make_lines():
        distances[line_id] = min(
            distances.get(line_id, math.inf), distance_to_line(point, line)
        )
    return distances


@pytest.mark.parametrize(
    ("tile_size", "few_strays"), [(16.0, 0), (16.0, 10_000), (500.0, 10_000)]
)
def test_finds_nearest_line_at_any_distance(
    spark, either_way, monkeypatch, tile_size, few_strays
):
    monkeypatch.setattr(proximity, "FEW_STRAYS", few_strays)
    points = sorted([*GRID_POINTS[::3], (3e7, -1e7), (-5e6, 0), (0, 5000)])
    index = LineIndex(make_df(spark, LINE_SCHEMA, make_lines()), "id", tile_size)
    actual = collect_sorted_rows(
        index.nearest(make_df(spark, POINT_SCHEMA, points), only="y != 40")
    )
    for (*_, line_id, distance), point in zip(actual, points, strict=True):
        distances = line_distances(point)
        nearest_id = min(
            n for n, d in distances.items() if d <= min(distances.values()) + 1e-6
        )
        expected = (
            (None, None)
            if point[1] == 40
            else (nearest_id, pytest.approx(distances[nearest_id], abs=1e-7))
        )
        assert (line_id, distance) == expected


def test_finds_lines_within_radius(spark, either_way):
    index = LineIndex(make_df(spark, LINE_SCHEMA, make_lines()), "id", tile_size=32.0)
    expected = [
        (*p, line_id)
        for p in GRID_POINTS[::3]
        for line_id, d in line_distances(p).items()
        if d < 6.1
    ]
    result_df = index.within(make_df(spark, POINT_SCHEMA, GRID_POINTS[::3]), 6.1)
    assert collect_sorted_rows(result_df, "x", "y", "id") == expected


def test_radius_is_exclusive_and_empty_index_matches_nothing(spark):
    points_df = make_df(spark, POINT_SCHEMA, [(5, 199), (5, 200)])
    lines_df = make_df(spark, LINE_SCHEMA, [(1, [(0, 0), (9, 0)])])
    assert collect_sorted_rows(LineIndex(lines_df, "id").within(points_df, 200)) == [
        (5, 199, 1, 199)
    ]
    assert collect_sorted_rows(
        LineIndex(lines_df.limit(0), "id").nearest(points_df), "id"
    ) == [(None,), (None,)]


def test_sweep_join_assigns_each_point_to_one_bounded_batch(monkeypatch):
    monkeypatch.setattr(tiling, "PAIRS_AT_ONCE", 100)
    x, y = np.array(GRID_POINTS, dtype=float).T
    batches = list(
        tiling.sweep_join(
            x, y, tuple(np.full(3, v) for v in (-40.0, 0.0, 40.0, 10.0)), 7
        )
    )
    assert sum(len(set(point_indices)) for _, point_indices in batches) == 41 * 6
    assert sum(len(point_indices) for _, point_indices in batches) == 41 * 6 * 3
    assert max(len(point_indices) for _, point_indices in batches) <= 103


def scale_to_map_coordinates(shape, factor: int):
    """Recursively scale and translate a nested geometry to map-scale coordinates."""
    if isinstance(shape, tuple):
        return 2_000_000 + shape[0] * factor, 200_000 + shape[1] * factor
    return [scale_to_map_coordinates(part, factor) for part in shape]


def test_overlap_areas_with_holes_and_shared_boundaries(spark, either_way):
    areas = [
        (area_id, scale_to_map_coordinates(shape, 100))
        for area_id, _, _, shape in make_areas()
        if shape
    ]
    left_df, right_df = (
        make_df(spark, f"{id_col} bigint, geom {AREA}", areas) for id_col in "lr"
    )
    actual = {
        (a, b): overlap
        for a, b, overlap in overlap_areas(left_df, "l", right_df, "r").collect()
    }
    for (a, left_geom), (b, right_geom) in product(areas, repeat=2):
        expected = pytest.approx(
            brute_force.overlap(left_geom, right_geom), rel=1e-9, abs=1e-3
        )
        assert actual.get((a, b), 0) == expected


def test_length_inside_excludes_segments_on_boundary(spark, either_way):
    areas = [
        (area_id, scale_to_map_coordinates(shape, 100))
        for area_id, _, _, shape in make_areas()
        if shape
    ]
    boundary_cases = [
        [(-30, 20), (50, 20)],
        [(10, 30), (30, 10)],
        [(-25, -25), (25, 25)],
        [(0, 10), (50, 10)],
    ]
    lines = [
        scale_to_map_coordinates(line, 100)
        for line in [*boundary_cases, *(line for _, line in make_lines())]
    ]
    result_df = length_inside(
        make_df(spark, f"geom {LINE}", [(line,) for line in [*lines, None]]),
        make_df(spark, f"id bigint, geom {AREA}", areas),
        "id",
    )
    expected = {
        area_id: sum(brute_force.length_inside(line, area) for line in lines)
        for area_id, area in areas
    }
    assert dict(result_df.collect()) == pytest.approx(expected)


def test_merge_runs_joins_segments_regardless_of_direction(spark):
    a, b, c, d = (0, 0), (1, 0), (2, 1), (-1, 5)
    segments = [
        (1, [c, b]),
        (1, [a, b]),
        (1, [c, (3, 3), d]),
        (2, [a, b]),
        (2, [c, b]),
        (2, [c, a]),
    ]
    merged = dict(
        merge_runs(
            make_df(spark, LINE_SCHEMA, [*segments, (3, [b, c, a, b])]), "id"
        ).collect()
    )
    assert merged[1] == [d, (3, 3), c, b, a]
    assert merged[2] in ([a, b, c, a], [a, c, b, a])
    assert merged[3] == [b, c, a, b]


def test_simplification_stays_within_tolerance_and_leaves_no_redundant_vertices(spark):
    rng = random.Random(3)
    rings = [
        random_star_ring(rng, 0, 0, radius, n)
        for radius in (5, 120, 900)
        for n in (3, 4, 12, 300)
    ]
    rings.append([(0, 0), (0, 0), (500, 0), (500, 0), (900, 0), (900, 900), (0, 0)])
    indices_df = make_df(spark, f"ring {LINE}", [(r,) for r in rings]).select(
        simplify_ring_indices("ring", 50)
    )

    def is_within_tolerance(ring, start, end):
        return all(
            distance_to_line(v, [ring[start], ring[end]]) <= 50 for v in ring[start:end]
        )

    for ring, (indices,) in zip(rings, indices_df.collect(), strict=True):
        assert (indices[0], indices[-1]) == (0, len(ring) - 1)
        assert len(indices) >= 4
        assert all(
            is_within_tolerance(ring, start, end) for start, end in pairwise(indices)
        )
        assert len(indices) == 4 or not any(
            is_within_tolerance(ring, *span) for span in zip(indices, indices[2:])
        )
    with override_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1):
        unbatched_rows = indices_df.select("*").collect()
    single_partition_df = make_df(
        spark, f"ring {LINE}", [(r,) for r in rings]
    ).coalesce(1)
    assert (
        single_partition_df.select(simplify_ring_indices("ring", 50)).collect()
        == unbatched_rows
    )


def test_count_recent_nearby_handles_dense_clusters_and_tile_boundaries(
    spark, either_way
):
    rng = random.Random(11)
    points = [
        (rng.randint(-r, r) * 20, rng.randint(-r, r) * 20)
        for r in [12] * 500 + [90] * 200
    ]
    events = sorted(
        {(*point, rng.choice([-15, -1, 0, 0, 1, 14, 15, 57])) for point in points}
    )
    weighted_events = [(*event, rng.randint(1, 3)) for event in events]
    result_df = count_recent_nearby(
        make_df(spark, f"{POINT_SCHEMA}, day_no int, weight bigint", weighted_events),
        400,
        14,
    )
    expected = []
    for x, y, day in events:
        neighbors = [
            e
            for e in weighted_events
            if 1 <= day - e[2] <= 14 and math.dist((x, y), e[:2]) <= 400
        ]
        days_since_latest = min((day - e[2] for e in neighbors), default=None)
        expected.append((x, y, day, sum(e[3] for e in neighbors), days_since_latest))
    assert collect_sorted_rows(result_df) == expected
