"""Brute-force reference implementations for testing the geometry and graph operators."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import pairwise


def random_star_ring(
    rng: random.Random, x: int, y: int, radius: int, num_vertices: int = 9
) -> list[tuple]:
    """Generate a closed, usually concave ring with integer coordinates around (x, y)."""
    angles = [2 * math.pi * i / num_vertices for i in range(num_vertices)]
    radii = [rng.uniform(0.6, 1) * radius for _ in angles]
    ring = [
        (x + round(r * math.cos(t)), y + round(r * math.sin(t)))
        for r, t in zip(radii, angles)
    ]
    return [*ring, ring[0]][:: rng.choice([1, -1])]


def area_edges(area) -> list[tuple]:
    return [edge for polygon in area for ring in polygon for edge in pairwise(ring)]


def is_strictly_inside(point, area) -> bool:
    """Run a point-in-polygon test using each ring's winding number, excluding the boundary."""
    x, y = point

    def orientation(a, b):
        return (b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0])

    def winding_number(ring):
        return sum(
            (a[1] <= y < b[1] and orientation(a, b) > 0)
            - (b[1] <= y < a[1] and orientation(a, b) < 0)
            for a, b in pairwise(ring)
        )

    if any(
        orientation(a, b) == 0 and min(a, b) <= (x, y) <= max(a, b)
        for a, b in area_edges(area)
    ):
        return False
    return any(
        winding_number(exterior) and not any(map(winding_number, holes))
        for exterior, *holes in area
    )


def distance_to_line(point, line) -> float:
    def distance_to_segment(a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        t = ((point[0] - a[0]) * dx + (point[1] - a[1]) * dy) / (dx * dx + dy * dy or 1)
        t = min(max(t, 0), 1)
        return math.dist(point, (a[0] + t * dx, a[1] + t * dy))

    return min(distance_to_segment(a, b) for a, b in pairwise(line))


def crossing_fractions(p, q, edges) -> list[Fraction]:
    """Return the sorted fractions along segment pq where the extended edges cross it, plus 0 and 1."""
    fractions = {Fraction(0), Fraction(1)}
    for a, b in edges:
        ex, ey = b[0] - a[0], b[1] - a[1]
        if determinant := (q[0] - p[0]) * ey - (q[1] - p[1]) * ex:
            fractions.add(
                Fraction((a[0] - p[0]) * ey - (a[1] - p[1]) * ex)
                / Fraction(determinant)
            )
    return sorted(t for t in fractions if 0 <= t <= 1)


def length_inside(line, area) -> float:
    """Split the line at every crossing and sum the lengths of pieces whose midpoint is in `area`."""
    return sum(
        float(end - start) * math.dist(p, q)
        for p, q in pairwise(line)
        for start, end in pairwise(crossing_fractions(p, q, area_edges(area)))
        if is_strictly_inside(
            [u + (v - u) * (start + end) / 2 for u, v in zip(p, q)], area
        )
    )


def overlap(area_a, area_b) -> float:
    """Compute the intersection area by slab decomposition.

    No edges cross within a vertical slab, so each slab can be measured along its midline.
    """
    edges_a = area_edges(area_a)
    edges_b = area_edges(area_b)
    xs = {a[0] for a, _ in edges_b}
    xs |= {
        p[0] + (q[0] - p[0]) * t
        for p, q in edges_a
        for t in crossing_fractions(p, q, edges_b)
    }

    def y_intervals(edges, x):
        ys = sorted(
            a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0])
            for a, b in edges
            if (a[0] < x) != (b[0] < x)
        )
        return list(zip(ys[::2], ys[1::2]))

    return sum(
        (x_max - x_min) * max(min(top_a, top_b) - max(bottom_a, bottom_b), 0)
        for x_min, x_max in pairwise(sorted(map(float, xs)))
        for bottom_a, top_a in y_intervals(edges_a, (x_min + x_max) / 2)
        for bottom_b, top_b in y_intervals(edges_b, (x_min + x_max) / 2)
    )


def lowest_connected(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def shortest_path_distances(edges, sources) -> dict:
    """Run Bellman-Ford over undirected `(a, b, length)` edges, omitting unreachable nodes."""
    distances = dict.fromkeys(sources, 0.0)
    changed = True
    while changed:
        changed = False
        for a, b, length in edges:
            for start, end in ((a, b), (b, a)):
                if distances.get(start, math.inf) + length < distances.get(
                    end, math.inf
                ):
                    distances[end], changed = distances[start] + length, True
    return distances


def density_clusters(weights: dict, ids: dict, radius: float, min_weight: int) -> dict:
    """Run weighted DBSCAN and return each point's role (core, border or noise) and cluster id."""
    neighbors = {p: [q for q in weights if math.dist(p, q) <= radius] for p in weights}
    core = {p for p in weights if sum(weights[q] for q in neighbors[p]) >= min_weight}
    edges = [(ids[p], ids[q]) for p in core for q in neighbors[p] if q in core]
    component_ids = lowest_connected([ids[p] for p in core], edges)
    labels = {
        p: min((component_ids[ids[q]] for q in neighbors[p] if q in core), default=None)
        for p in weights
    }
    return {
        p: (
            "core" if p in core else "noise" if labels[p] is None else "border",
            labels[p],
        )
        for p in weights
    }
