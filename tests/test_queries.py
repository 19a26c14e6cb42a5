"""Tests for the catalog queries on the sample tables, using reference SQL where available."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import pairwise

import pytest

from blotter.queries import catalog, plain_sql
from tests import brute_force
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql

QUERIES = catalog()
QUERIES_WITH_REFERENCE_SQL = sorted(
    QUERIES.keys() & plain_sql.load_sql_definitions().keys()
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def results(spark, data_dir, request) -> dict[str, Future]:
    """Return a future per selected query. Small jobs mostly wait, so they run concurrently."""
    selected = {
        item.name.partition("[")[2].removesuffix("]") for item in request.session.items
    }

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in QUERIES_WITH_REFERENCE_SQL
            if name in selected
        }


def fetch_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement and return its rows, expanding each `{name}` to that reference SQL query."""
    subqueries = {
        name: f"({plain_sql.build_statement(name)})"
        for name in plain_sql.load_sql_definitions()
    }
    return [
        tuple(row.values())
        for row in run_sql(statement.format(**subqueries), data_dir).to_pylist()
    ]


def load_planar_areas(data_dir: str, layer: str) -> dict:
    edges_sql = f"SELECT * EXCLUDE (layer, tail, head) FROM {{area_edges}} WHERE layer = '{layer}'"
    edges_by_ring = defaultdict(dict)
    for *ring, x1, y1, x2, y2 in fetch_rows(data_dir, edges_sql):
        edges_by_ring[tuple(ring)][x1, y1] = (x2, y2)
    areas = defaultdict(list)
    for (feature_id, _, ring_no), next_vertex in sorted(edges_by_ring.items()):
        ring = [min(next_vertex)]
        for _ in next_vertex:
            ring.append(next_vertex[ring[-1]])
        areas[feature_id] += [[]] * (ring_no == 1)
        areas[feature_id][-1].append(ring)
    return areas


def load_network_lines(data_dir: str) -> dict:
    lines = fetch_rows(
        data_dir, "SELECT objectid, geom FROM street_network WHERE geom IS NOT NULL"
    )
    return {
        objectid: [(vertex["x"], vertex["y"]) for vertex in line]
        for objectid, line in lines
    }


def test_area_crosswalk_matches_brute_force(spark, data_dir):
    neighborhoods, districts = (
        load_planar_areas(data_dir, layer)
        for layer in ("neighborhood", "police_district")
    )
    expected = [
        (
            left_id,
            right_id,
            pytest.approx(overlap),
            pytest.approx(overlap / brute_force.overlap(left, left)),
        )
        for left_id, left in neighborhoods.items()
        for right_id, right in districts.items()
        if (overlap := brute_force.overlap(left, right)) >= 100
    ]
    assert collect_sorted_rows(QUERIES["area_crosswalk"](spark, data_dir)) == expected


def test_victims_per_street_mile_matches_brute_force(spark, data_dir):
    containment_sql = "SELECT feature_id FROM {location_backfill} JOIN {points_inside} USING (lon, lat)"
    victim_counts = Counter(fetch_rows(data_dir, containment_sql))
    lines = load_network_lines(data_dir).values()
    expected = [
        (
            feature_id,
            pytest.approx(
                sum(brute_force.length_inside(line, area) for line in lines) / 5280
            ),
            victim_counts[feature_id,],
        )
        for feature_id, area in load_planar_areas(data_dir, "neighborhood").items()
    ]
    result_df = QUERIES["victims_per_street_mile"](spark, data_dir)
    assert (
        collect_sorted_rows(result_df, "feature_id", "street_miles", "n_victims")
        == expected
    )


def test_boundary_simplify_keeps_original_vertices_of_every_ring(spark, data_dir):
    rings = {
        (feature_id, polygon_no, ring_no): [
            (vertex["x"], vertex["y"]) for vertex in ring
        ]
        for feature_id, area in fetch_rows(
            data_dir, "SELECT feature_id, geom FROM boundaries"
        )
        for polygon_no, polygon in enumerate(area or [])
        for ring_no, ring in enumerate(polygon)
    }
    planar_coords = {
        row[:2]: row[2:]
        for row in fetch_rows(data_dir, "SELECT * FROM {planar_points}")
    }
    retained_indices = defaultdict(list)
    for *key, vertex_no, lon, lat in collect_sorted_rows(
        QUERIES["boundary_simplify"](spark, data_dir)
    ):
        assert rings[tuple(key)][vertex_no] == (lon, lat)
        retained_indices[tuple(key)].append(vertex_no)
    assert retained_indices.keys() == rings.keys()
    for key, ring in rings.items():
        for start, end in pairwise(retained_indices[key]):
            chord = [planar_coords[ring[start]], planar_coords[ring[end]]]
            assert (
                max(
                    brute_force.distance_to_line(planar_coords[v], chord)
                    for v in ring[start:end]
                )
                <= 50
            )


def test_incident_sample_returns_100_complete_incidents(spark, data_dir):
    sampled_rows = set(collect_sorted_rows(QUERIES["incident_sample"](spark, data_dir)))
    assert len(sampled_rows) == 100
    assert sampled_rows <= set(
        fetch_rows(data_dir, "SELECT dc_key, n_victims FROM {incident_rollup}")
    )


def test_scans_prune_unused_columns(spark, data_dir, capsys):
    QUERIES["court_case_flag"](spark, data_dir).explain("formatted")
    read_schemas = {
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    }
    assert read_schemas == {
        "ReadSchema: struct<cartodb_id:bigint,dc_key:string>",
        "ReadSchema: struct<dc_number:string>",
    }
