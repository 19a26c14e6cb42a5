"""Boundary layers and the spatial relationships between their areas."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions import geometry
from blotter.functions.cleaning import normalize_integer_string
from blotter.functions.projection import to_feet
from blotter.functions.sql import double, named_exprs, is_in, text
from blotter.operators.joins import skew_join
from blotter.operators.lines import simplify_ring_indices
from blotter.operators.ordering import first_per_key
from blotter.operators.overlay import overlap_areas
from blotter.schemas import NAMED_LAYERS
from blotter.storage.scratch import materialize, materialize_if_large

# Smaller overlaps between layers are slivers from borders that were digitized twice.
MIN_OVERLAP_SQFT = 100
# Maximum deviation of a simplified outline from the original.
SIMPLIFY_TOLERANCE_FT = 50

LABEL = f"IF({is_in('layer', NAMED_LAYERS)}, raw_label, {normalize_integer_string('raw_label')})"


def boundary_layers(boundaries: DataFrame) -> DataFrame:
    """Return each feature with its `label` normalized and its `geom` projected to feet."""
    return boundaries.selectExpr(
        "feature_id",
        "layer",
        f"{LABEL} AS label",
        f"{geometry.map_area('geom', to_feet)} AS geom",
    )


def deduplicate_shapes(boundaries: DataFrame) -> DataFrame:
    """Keep the first feature for each layer and geometry, and add its `shape` hash."""
    return first_per_key(_with_shape_hash(boundaries), ["shape"], ["feature_id"])


def measure_boundaries(layers: DataFrame) -> DataFrame:
    """Replace the planar `geom` of each feature with its vertex count, area and bounds."""
    return layers.selectExpr(
        "*", f"{geometry.area_vertices('geom')} AS vertices"
    ).selectExpr(
        "* EXCEPT (geom, vertices)",
        f"{geometry.count('vertices')} AS n_vertices",
        f"{geometry.multipolygon_area('geom')} AS area_sqft",
        *geometry.bounds("vertices"),
    )


def layer_areas(boundaries: DataFrame, layer: str) -> DataFrame:
    """Apply `boundary_layers` to the features of one layer that have a non-null geometry."""
    return boundary_layers(
        boundaries.filter(f"layer = {text(layer)} AND geom IS NOT NULL")
    )


def adjacent_areas(boundaries: DataFrame) -> DataFrame:
    """Return the pairs of features in the same layer that share an edge, with the shared length.

    Shapes are deduplicated before their borders are compared, so duplicates add no comparisons;
    the results are joined back to them afterwards.
    """
    endpoints = "struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y)"
    edges = materialize(
        deduplicate_shapes(boundaries)
        .selectExpr("shape", "layer", "explode(flatten(geom)) AS ring")
        .selectExpr("shape", "layer", f"inline({geometry.edges('ring')})")
        .filter("x1 != x2 OR y1 != y2")
        .selectExpr(
            "shape",
            "layer",
            f"least({endpoints}) AS tail",
            f"greatest({endpoints}) AS head",
        )
        .distinct()
    )
    other_edges = edges.withColumnRenamed("shape", "other_shape")
    length_expr = geometry.norm("p.x - q.x", "p.y - q.y")
    borders = materialize_if_large(
        skew_join(edges, other_edges, ["layer", "tail", "head"])
        .selectExpr("*", f"{to_feet('tail')} AS p", f"{to_feet('head')} AS q")
        .groupBy("layer", "shape", "other_shape")
        .agg(*named_exprs(n_edges="count(*)", shared_ft=f"sum({length_expr})"))
    )
    feature_shapes = _with_shape_hash(boundaries).select("shape", "feature_id")
    left = skew_join(borders, feature_shapes.toDF("shape", "feature_a"), ["shape"])
    right = feature_shapes.toDF("other_shape", "feature_b")
    return skew_join(left, right, ["other_shape"], "feature_a < feature_b").select(
        "feature_a", "feature_b", "layer", "n_edges", "shared_ft"
    )


def crosswalk(
    boundaries: DataFrame,
    from_layer: str,
    to_layer: str,
    min_overlap_sqft: float = MIN_OVERLAP_SQFT,
) -> DataFrame:
    """Build an area-weighted crosswalk from one layer (`from_id`) to another (`to_id`)."""
    sources = layer_areas(boundaries, from_layer).selectExpr(
        "feature_id AS from_id", "geom"
    )
    targets = layer_areas(boundaries, to_layer).selectExpr(
        "feature_id AS to_id", "geom"
    )
    source_areas = sources.selectExpr(
        "from_id", f"{geometry.multipolygon_area('geom')} AS size"
    )
    return (
        overlap_areas(sources, "from_id", targets, "to_id")
        .filter(f"overlap >= {double(min_overlap_sqft)}")
        .join(source_areas, "from_id")
        .selectExpr(
            "from_id",
            "to_id",
            "overlap AS overlap_sqft",
            "try_divide(overlap, size) AS share",
        )
    )


def simplified_vertices(
    boundaries: DataFrame, tolerance_ft: float = SIMPLIFY_TOLERANCE_FT
) -> DataFrame:
    """Simplify every ring within the tolerance and return the remaining vertices."""
    return (
        boundaries.selectExpr("feature_id", "posexplode(geom) AS (polygon_no, polygon)")
        .selectExpr(
            "feature_id", "polygon_no", "posexplode(polygon) AS (ring_no, ring)"
        )
        .withColumn(
            "kept",
            simplify_ring_indices(geometry.map_line("ring", to_feet), tolerance_ft),
        )
        .selectExpr("*", "explode_outer(kept) AS vertex_no")
        .selectExpr(
            "* EXCEPT (ring, kept)",
            "ring[vertex_no].x AS lon",
            "ring[vertex_no].y AS lat",
        )
    )


def _with_shape_hash(boundaries: DataFrame) -> DataFrame:
    """Add a `shape` key to non-null geometries: a 128-bit hash of layer, vertices and nesting."""
    ring_sizes = (
        "string(transform(geom, rings -> transform(rings, ring -> size(ring))))"
    )
    hash_exprs = ", ".join(
        f"xxhash64({seed}, layer, {ring_sizes}, geom) AS h{seed}" for seed in (1, 2)
    )
    return boundaries.filter("geom IS NOT NULL").selectExpr(
        "*", f"struct({hash_exprs}) AS shape"
    )
