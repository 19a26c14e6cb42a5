"""Exact grid-based DBSCAN that avoids enumerating all point pairs in dense regions.

Cells are small enough that all points in a cell are neighbours (Gan and Tao, "DBSCAN Revisited",
2015). All points in a dense cell are therefore core points without any distance check, and
clusters are connected components of cells. One pair of points within the radius is enough to
connect two cells, and it is found by repeatedly subdividing their bounding boxes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions.geometry import norm
from blotter.functions.sql import double, named_exprs
from blotter.operators.components import connected_components, with_component
from blotter.operators.joins import skew_join, lookup_join
from blotter.operators.tiling import TILE, tile_of, tiles_between
from blotter.storage.scratch import materialize, materialize_with_metrics

# Boxes are subdivided until at most this many distance comparisons per core point remain.
COMPARISONS_PER_POINT = 200
# Cell side length as a fraction of the radius, chosen to keep the diagonal below the radius.
_CELL_SIZE_RATIO = 0.7
_CELL = ["col", "row"]


def density_clusters(
    points: DataFrame,
    radius: float,
    min_weight: int,
    comparisons_per_point: int = COMPARISONS_PER_POINT,
) -> DataFrame:
    """Assign a `role` and `cluster_id` to distinct points (`x, y`, `weight`, unique `place_id`).

    A point is `core` if the total weight within `radius`, including its own, is at least
    `min_weight`. Transitively connected core points form a cluster, identified by its minimum core
    id. A non-core point with a core neighbour is `border` and is assigned the lowest neighbouring
    cluster id. All other points are `noise`.
    """
    cell_size = double(_CELL_SIZE_RATIO * radius)
    points = materialize(
        points.selectExpr(
            "x",
            "y",
            "weight",
            "place_id",
            f"x / {cell_size} AS u",
            f"y / {cell_size} AS v",
        ).selectExpr("*", "floor(u) AS col", "floor(v) AS row")
    )
    total_weight = named_exprs(total="sum(weight)")
    is_sparse = f"total < {min_weight}"
    sparse_cells = points.groupBy(*_CELL).agg(*total_weight).filter(is_sparse)
    sparse_points = lookup_join(points, sparse_cells, _CELL, "left_semi")
    neighbourhoods = _join_neighbours(sparse_points, points, "weight", radius).groupBy(
        "x", "y", "place_id"
    )
    non_core = materialize(neighbourhoods.agg(*total_weight).filter(is_sparse))
    clustered = _cluster_core(
        points.join(non_core, "place_id", "left_anti"), radius, comparisons_per_point
    )
    border_points = (
        _join_neighbours(non_core, clustered, "cluster_id", radius)
        .groupBy("place_id")
        .agg(*named_exprs(cluster_id="min(cluster_id)"))
    )
    return clustered.selectExpr("x", "y", "'core' AS role", "cluster_id").unionByName(
        non_core.join(border_points, "place_id", "left").selectExpr(
            "x", "y", "IF(cluster_id IS NULL, 'noise', 'border') AS role", "cluster_id"
        )
    )


def _cluster_core(
    core: DataFrame, radius: float, comparisons_per_point: int
) -> DataFrame:
    """Return `x, y, cluster_id` for core points, using the connected components of their cells."""
    core, metrics = materialize_with_metrics(core, rows="count(*)")
    boxes = materialize(_bounding_boxes(core, 0))
    edges = _cell_links(core, boxes, radius, comparisons_per_point * metrics["rows"])
    cells = boxes.select(*_CELL, "box.id")
    cells = materialize(
        with_component(cells, "id", connected_components(edges), "component")
    )
    cluster_ids = cells.groupBy("component").agg(*named_exprs(cluster_id="min(id)"))
    clustered = lookup_join(
        core, lookup_join(cells, cluster_ids, ["component"], "inner"), _CELL, "inner"
    )
    return materialize(clustered.select("x", "y", "cluster_id"))


def _join_neighbours(
    query_points: DataFrame, candidates: DataFrame, value_col: str, radius: float
) -> DataFrame:
    """Join each query point to the `value_col` of every candidate within `radius`.

    `query_points` come from sparse cells, which bounds the number of matches per candidate.
    """
    tile_size = 2 * radius
    padded_radius = double(1.001 * radius)
    probes = (
        query_points.selectExpr("x", "y", "place_id")
        .selectExpr(
            "*",
            f"{tiles_between(f'x - {padded_radius}', f'x + {padded_radius}', tile_size)} AS _column",
        )
        .selectExpr(
            "*",
            f"{tiles_between(f'y - {padded_radius}', f'y + {padded_radius}', tile_size)} AS _row",
        )
    )
    tiled_candidates = candidates.selectExpr(
        *tile_of("x", "y", tile_size), "x AS other_x", "y AS other_y", value_col
    )
    within_radius = f"{norm('x - other_x', 'y - other_y')} <= {double(radius)}"
    return lookup_join(tiled_candidates, probes, TILE, "inner", within_radius)


def _subcell_exprs(level: int) -> list[str]:
    """Return SQL expressions for a point's subcell after halving the cell size `level` times."""
    return [f"floor(u * {1 << level}L) AS col", f"floor(v * {1 << level}L) AS row"]


def _bounding_boxes(core: DataFrame, level: int) -> DataFrame:
    """Compute the bounding box, point count and a representative point for each subcell."""
    box = """named_struct('min_x', min(x), 'min_y', min(y), 'max_x', max(x), 'max_y', max(y),
        'places', count(*), 'id', min(place_id), 'x', min_by(x, place_id), 'y', min_by(y, place_id),
        'col', col, 'row', row)"""
    binned_points = core.selectExpr("x", "y", "place_id", *_subcell_exprs(level))
    return binned_points.groupBy(*_CELL).agg(*named_exprs(box=box))


def _cell_links(
    core: DataFrame, cells: DataFrame, radius: float, max_comparisons: int
) -> DataFrame:
    """Return edges `a, b` between cells that have core points within `radius` of each other."""
    radius_sql = double(radius)
    gaps = (
        f"greatest(p.min_{ax} - q.max_{ax}, q.min_{ax} - p.max_{ax}, 0D)" for ax in "xy"
    )
    boxes_in_range = f"{norm(*gaps)} <= {radius_sql}"
    points_in_range = f"{norm('p.x - q.x', 'p.y - q.y')} <= {radius_sql}"

    pairs = (
        cells.selectExpr(
            "box AS p", "row AS middle", "explode(sequence(col - 2, col + 2)) AS col"
        )
        .selectExpr("p", "col", "explode(sequence(middle - 2, middle + 2)) AS row")
        .join(cells.withColumnRenamed("box", "q"), _CELL)
        .selectExpr("p.id AS a", "q.id AS b", "p", "q")
        .filter(f"a < b AND {boxes_in_range}")
    )
    edges, level = pairs.select("a", "b").limit(0), 0
    while True:
        pairs, metrics = materialize_with_metrics(
            pairs,
            left=f"coalesce(sum(IF({points_in_range}, 0D, double(p.places) * q.places)), 0D)",
        )
        new_edges = pairs.filter(points_in_range).select("a", "b").distinct()
        edges = edges.unionByName(new_edges)
        pairs = lookup_join(pairs, new_edges, ["a", "b"], "left_anti")
        if metrics["left"] <= max_comparisons:
            break
        level += 2
        child_boxes = _bounding_boxes(core, level).selectExpr(
            "shiftright(col, 2) AS col", "shiftright(row, 2) AS row", "box AS part"
        )
        pairs = _split_box_pairs(pairs, child_boxes).filter(boxes_in_range)
    points = core.selectExpr(*_subcell_exprs(level), "struct(x, y) AS part")
    return edges.unionByName(
        _split_box_pairs(pairs, points)
        .filter(points_in_range)
        .select("a", "b")
        .distinct()
    )


def _split_box_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each pair of boxes `p` and `q` into all pairs of their child boxes or points."""
    for side, other in ("pq", "qp"):
        keyed = pairs.selectExpr("a", "b", other, f"{side}.col", f"{side}.row")
        pairs = skew_join(keyed, children.withColumnRenamed("part", side), _CELL).drop(
            *_CELL
        )
    return pairs
