"""Spatial overlay measures: polygon intersection area and line length within polygons.

Clipped geometries are never built: Spark joins nearby edges and sums their contributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions import geometry
from blotter.functions.geometry import EDGE_COLUMNS, clamp
from blotter.functions.sql import named_exprs
from blotter.operators.containment import AreaIndex
from blotter.operators.grid import BoxIndex, join_overlapping_boxes
from blotter.operators.joins import skew_join
from blotter.session import run_concurrently
from blotter.storage.scratch import materialize

_EDGE_CELL_SIZE = 512.0
_SEGMENT = ["x", "y", "dx", "dy"]


def polygon_boxes(areas: DataFrame, area_id: str) -> BoxIndex:
    """Index each planar polygon by bounding box, with the interior to the left of its `edges`."""
    return BoxIndex.of(
        areas.selectExpr(area_id, "posexplode_outer(geom) AS (part, polygon)")
        .filter("polygon IS NOT NULL")
        .selectExpr(
            area_id,
            "part",
            *geometry.bounds("polygon[0]"),
            f"{geometry.polygon_edges(geometry.orient_polygon('polygon'))} AS edges",
        )
    )


def overlap_areas(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str
) -> DataFrame:
    """Compute the exact `overlap` area of each left/right pair whose bounding boxes intersect.

    A polygon is the signed sum of the trapezoids below its edges, so an intersection is the
    signed sum of the intersections of such trapezoids. Only edges with overlapping x ranges
    contribute; they are joined on vertical strips as wide as the right polygon's mean edge.
    """
    left_index, right_index = run_concurrently(
        left.sparkSession,
        lambda: polygon_boxes(left, left_id),
        lambda: polygon_boxes(right, right_id),
    )
    width_expr = f"{geometry.total('edges', lambda e: f'abs({e}.x2 - {e}.x1)')} / size(edges) AS width"
    right_polygons = right_index.rows.withColumnRenamed(
        "part", "other_part"
    ).selectExpr("*", width_expr)
    pairs = join_overlapping_boxes(
        left_index, BoxIndex(right_polygons.drop("edges"), right_index.cell_sizes)
    )
    left_pieces = _clip_edges_to_strips(pairs, "other_min_x", "other_max_x").selectExpr(
        left_id, right_id, "other_part", "strip", "min_y AS base", "piece AS a"
    )
    right_pieces = _clip_edges_to_strips(right_polygons, "min_x", "max_x").selectExpr(
        right_id, "other_part", "strip", "piece AS b"
    )

    def height_at(piece: str, x: str) -> str:
        return f"({piece}.y1 - base + ({x} - {piece}.x1) * {piece}.slope)"

    # The lower of two lines is their mean minus half their gap; the gap may change sign once.
    mean_gap = """IF(gap0 * gap1 >= 0, abs(gap0 + gap1),
        (gap0 * gap0 + gap1 * gap1) / (abs(gap0) + abs(gap1))) / 2"""
    return (
        skew_join(
            left_pieces,
            right_pieces,
            [right_id, "other_part", "strip"],
            "a.west < b.east AND b.west < a.east",
        )
        .selectExpr(
            "*", "greatest(a.west, b.west) AS west", "least(a.east, b.east) AS east"
        )
        .selectExpr(
            left_id,
            right_id,
            "a.heading * b.heading * (east - west) AS signed_width",
            f"{height_at('a', '(west + east) / 2')} + {height_at('b', '(west + east) / 2')} AS heights",
            f"{height_at('a', 'west')} - {height_at('b', 'west')} AS gap0",
            f"{height_at('a', 'east')} - {height_at('b', 'east')} AS gap1",
        )
        .groupBy(left_id, right_id)
        .agg(*named_exprs(overlap=f"sum(signed_width * (heights - {mean_gap}) / 2)"))
    )


def length_inside(
    lines: DataFrame,
    areas: DataFrame,
    area_id: str,
    area_index: AreaIndex | None = None,
) -> DataFrame:
    """Sum the `length` of `lines` strictly inside each area, reusing `area_index` if given.

    Segments are split wherever they intersect a boundary. Each piece is then entirely inside or
    outside an area, so only its midpoint is tested. Pieces along the area's boundary are excluded.
    """
    areas = areas.selectExpr(
        f"{area_id} AS feature_id", "'' AS layer", "'' AS label", "geom"
    )
    segments = lines.selectExpr(f"inline({geometry.edges('geom')})").filter(
        "x1 != x2 OR y1 != y2"
    )
    segments = segments.groupBy(*EDGE_COLUMNS).agg(*named_exprs(copies="count(*)"))
    segments = segments.selectExpr(
        "x1 AS x",
        "y1 AS y",
        "x2 - x1 AS dx",
        "y2 - y1 AS dy",
        "copies",
        *geometry.EDGE_BBOX_EXPRS,
    )
    rings = areas.selectExpr("feature_id", "explode(flatten(geom)) AS ring")
    edges = rings.selectExpr("feature_id", f"inline({geometry.edges('ring')})")
    segment_index, boundary_index, area_index = run_concurrently(
        lines.sparkSession,
        lambda: BoxIndex.of(segments, _EDGE_CELL_SIZE),
        lambda: BoxIndex.of(
            edges.selectExpr("*", *geometry.EDGE_BBOX_EXPRS), _EDGE_CELL_SIZE
        ),
        lambda: area_index or AreaIndex(areas),
    )
    midpoint = "(cuts[piece] + cuts[piece + 1]) / 2"
    pieces = materialize(
        segment_index.rows.join(
            _segment_intersections(
                join_overlapping_boxes(segment_index, boundary_index)
            ),
            _SEGMENT,
            "left",
        )
        .selectExpr(
            "*",
            "array_sort(array_union(coalesce(met, array()), array(0D, 1D))) AS cuts",
        )
        .selectExpr("*", "explode(sequence(0, size(cuts) - 2)) AS piece")
        .selectExpr(
            f"x + dx * {midpoint} AS x",
            f"y + dy * {midpoint} AS y",
            f"copies * {geometry.norm('dx', 'dy')} * (cuts[piece + 1] - cuts[piece]) AS length",
            f"filter(shared, part -> {midpoint} BETWEEN part.low AND part.high).feature_id AS along",
        )
    )
    interior_pieces = area_index.containing(pieces).filter(
        "array_contains(along, feature_id) IS NOT TRUE"
    )
    return (
        interior_pieces.select("feature_id", "length")
        .union(areas.selectExpr("feature_id", "0D"))
        .groupBy("feature_id")
        .agg(*named_exprs(length="sum(length)"))
        .selectExpr(
            f"feature_id AS {area_id}", "IF(length < 1E-7, 0D, length) AS length"
        )
    )


def _segment_intersections(pairs: DataFrame) -> DataFrame:
    """Find each segment's boundary intersections (`met`) and collinear overlaps (`shared`).

    Positions are fractions of the segment's length.
    """
    crossing_expr = (
        "IF(off2 = 0, along2, along1 + (along2 - along1) * off1 / (off1 - off2))"
    )
    interval_exprs = {
        name: clamp(
            f"IF(off1 = 0 AND off2 = 0, {sql_func}(along1, along2), {crossing_expr})"
        )
        for name, sql_func in (("low", "least"), ("high", "greatest"))
    }
    return (
        pairs.selectExpr(
            *_SEGMENT,
            "feature_id",
            *(f"dx * (y{end} - y) - dy * (x{end} - x) AS off{end}" for end in "12"),
            *(
                f"(dx * (x{end} - x) + dy * (y{end} - y)) / (dx * dx + dy * dy) AS along{end}"
                for end in "12"
            ),
        )
        .filter("off1 * off2 <= 0")
        .select(*_SEGMENT, "feature_id", *named_exprs(**interval_exprs))
        .groupBy(*_SEGMENT)
        .agg(
            *named_exprs(
                met="array_union(collect_set(low), collect_set(high))",
                shared="collect_list(IF(low < high, struct(feature_id, low, high), NULL))",
            )
        )
    )


def _clip_edges_to_strips(polygons: DataFrame, min_x: str, max_x: str) -> DataFrame:
    """Clip each edge to the range from `min_x` to `max_x` and split it into one piece per strip."""
    piece_expr = """named_struct(
        'west', greatest(west, strip * width), 'east', least(east, (strip + 1) * width),
        'x1', x1, 'y1', y1, 'slope', (y2 - y1) / (x2 - x1), 'heading', sign(x2 - x1))"""
    return (
        polygons.selectExpr("*", "inline(edges)")
        .selectExpr(
            "*",
            f"greatest(least(x1, x2), {min_x}) AS west",
            f"least(greatest(x1, x2), {max_x}) AS east",
        )
        .filter("west < east")
        .selectExpr(
            "*",
            "explode_outer(sequence(floor(west / width), floor(east / width))) AS strip",
        )
        .selectExpr("*", f"{piece_expr} AS piece")
        .drop("edges", *EDGE_COLUMNS)
    )
