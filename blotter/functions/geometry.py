"""Planar geometry on plain structs and arrays (see `blotter.schemas` for their types).

Joins use flat columns with fixed names: `x, y` for a point, `x1, y1, x2, y2` for an edge and
`min_x, min_y, max_x, max_y` for a bounding box. The constants at the end of this module are SQL
expressions over those columns.
"""

from __future__ import annotations

from collections.abc import Callable

from blotter.functions.sql import double

EDGE_COLUMNS = ("x1", "y1", "x2", "y2")
BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")


def point(x: str, y: str) -> str:
    """Build a point struct."""
    return f"named_struct('x', {x}, 'y', {y})"


def norm(dx: str, dy: str) -> str:
    """Return the Euclidean norm. Much faster than `hypot`, and map coordinates cannot overflow."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def cell(coordinate: str, cell_size: float) -> str:
    """Return the index of the grid column or row that contains a coordinate."""
    return f"floor(({coordinate}) / {double(cell_size)})"


def map_line(line: str, transform_vertex: Callable[[str], str]) -> str:
    """Apply `transform_vertex` to each vertex of a line."""
    return f"transform({line}, vertex -> {transform_vertex('vertex')})"


def map_area(multipolygon: str, transform_vertex: Callable[[str], str]) -> str:
    """Apply `transform_vertex` to each vertex of a multipolygon."""
    return f"transform({multipolygon}, rings -> transform(rings, ring -> {map_line('ring', transform_vertex)}))"


def area_vertices(multipolygon: str) -> str:
    """Flatten a multipolygon into a single array of vertices."""
    return f"flatten(flatten({multipolygon}))"


def count(array: str) -> str:
    """Return the size of an array, or 0 if it is null."""
    return f"coalesce(array_size({array}), 0)"


def bounds(vertices: str) -> list[str]:
    """Return the bounding box columns for an array of vertices."""
    return [
        f"array_{agg}({vertices}.{axis}) AS {agg}_{axis}"
        for agg, axis in _split_bbox_column_names()
    ]


def bounds_aggregates() -> dict[str, str]:
    """Return aggregate expressions that merge bounding boxes across rows."""
    return {
        f"{agg}_{axis}": f"{agg}({agg}_{axis})"
        for agg, axis in _split_bbox_column_names()
    }


def edges(line: str) -> str:
    """Return the edges between consecutive vertices of a line or ring."""
    return f"""transform(slice({line}, 2, size({line})), (head, i) ->
        named_struct('x1', {line}[i].x, 'y1', {line}[i].y, 'x2', head.x, 'y2', head.y))"""


def polygon_edges(polygon: str) -> str:
    """Return the edges of all rings of a polygon."""
    return f"flatten(transform({polygon}, ring -> {edges('ring')}))"


def total(array: str, term: Callable[[str], str] = lambda value: value) -> str:
    """Sum `term` over the elements of an array."""
    return f"aggregate({array}, 0D, (so_far, item) -> so_far + {term('item')})"


def line_length(line: str) -> str:
    """Return the length of a line."""
    return total(edges(line), lambda e: norm(f"{e}.x2 - {e}.x1", f"{e}.y2 - {e}.y1"))


def signed_area(ring: str) -> str:
    """Return the signed area of a ring, positive for counter-clockwise winding.

    Y values are taken relative to the first vertex to avoid precision loss on large coordinates.
    """
    origin_y = f"{ring}[0].y"
    return total(
        edges(ring),
        lambda e: f"({e}.x1 - {e}.x2) * (({e}.y1 - {origin_y}) + ({e}.y2 - {origin_y})) / 2",
    )


def multipolygon_area(multipolygon: str) -> str:
    """Return the area of the exterior rings minus their holes, regardless of winding order."""
    ring_areas = f"transform(rings, (ring, place) -> abs({signed_area('ring')}) * IF(place = 0, 1, -1))"
    return total(f"flatten(transform({multipolygon}, rings -> {ring_areas}))")


def orient_polygon(polygon: str) -> str:
    """Orient a polygon's exterior ring counter-clockwise and its holes clockwise."""
    has_correct_winding = f"({signed_area('ring')} > 0) = (place = 0)"
    return f"transform({polygon}, (ring, place) -> IF({has_correct_winding}, ring, reverse(ring)))"


def clamp(value: str) -> str:
    """Clamp a value to [0, 1]; null becomes 0."""
    return f"least(greatest({value}, 0D), 1D)"


def _split_bbox_column_names() -> list[list[str]]:
    return [name.split("_") for name in BBOX_COLUMNS]


_EDGE_PROJECTION_FRACTION = clamp(
    "try_divide((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1),"
    " (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))"
)

EDGE_BBOX_EXPRS = (
    "least(x1, x2) AS min_x",
    "least(y1, y2) AS min_y",
    "greatest(x1, x2) AS max_x",
    "greatest(y1, y2) AS max_y",
)
DISTANCE_TO_EDGE = norm(
    f"x - x1 - {_EDGE_PROJECTION_FRACTION} * (x2 - x1)",
    f"y - y1 - {_EDGE_PROJECTION_FRACTION} * (y2 - y1)",
)
DISTANCE_TO_BBOX = norm(
    "greatest(min_x - x, x - max_x, 0D)", "greatest(min_y - y, y - max_y, 0D)"
)
