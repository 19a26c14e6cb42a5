"""Multi-source shortest paths over a network of line segments.

The network is partitioned into spatially compact tiles of bounded size, each stored as one row with
its current distances. Each iteration takes the tiles that received candidate distances (`offers`),
relaxes edges from the improved nodes, sends improved boundary distances to neighbouring tiles, and
materializes all tiles again. The number of iterations is the number of tiles that the longest path
crosses, not its number of edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import EDGE_COLUMNS, cell
from blotter.functions.sql import named_exprs
from blotter.operators.tiling import expand_ranges
from blotter.storage.scratch import materialize, materialize_with_metrics

LINKS_PER_TILE = 50_000
_Z_ORDER_CELL_SIZE = 256.0
_Z_ORDER_BITS = 20


def distance_from_sources(
    links: DataFrame, id_column: str, links_per_tile: int = LINKS_PER_TILE
) -> DataFrame:
    """Return the `distance` from the nearest source to each link's nearer endpoint.

    `links` has a bigint id, the endpoints `x1, y1, x2, y2`, a `length` and `is_source`, which marks
    both endpoints as sources. Links are undirected and connect where their endpoints are equal.
    The distance is null for unreachable links.
    """
    spark = links.sparkSession
    links = links.selectExpr(
        f"{id_column} AS link", *EDGE_COLUMNS, "length", "is_source"
    )
    active_tiles = _build_tiles(links, links_per_tile)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in active_tiles.dtypes)
    tiles = materialize(active_tiles.mapInArrow(_relax_tiles, schema))
    while True:
        messages, metrics = materialize_with_metrics(
            tiles.selectExpr("explode(offers) AS offer")
            .groupBy(F.col("offer.tile").alias("tile"))
            .agg(*named_exprs(offers="collect_list(offer)")),
            tiles="count(*)",
        )
        if not metrics["tiles"]:
            break
        active_tiles = tiles.drop("offers").join(messages, "tile")
        inactive_tiles = tiles.join(messages, "tile", "left_anti").withColumn(
            "offers", F.array()
        )
        tiles = materialize(
            active_tiles.mapInArrow(_relax_tiles, schema).unionByName(inactive_tiles)
        )
    endpoints_expr = (
        f"arrays_zip(links.link, tails, heads)) AS ({id_column}, tail, head"
    )
    distance_expr = "nullif(least(tail, head), double('inf')) AS distance"
    return tiles.selectExpr(f"inline({endpoints_expr})").selectExpr(
        id_column, distance_expr
    )


def _build_tiles(links: DataFrame, links_per_tile: int) -> DataFrame:
    """Build one row per `tile` with its `links` and the distances at their `tails` and `heads`.

    `gates` lists the boundary nodes shared with other tiles, and `offers` starts as its sources.
    """
    links, metrics = materialize_with_metrics(links, rows="count(*)")
    n_tiles = max(math.ceil(metrics["rows"] / links_per_tile), 1)
    links = links.repartitionByRange(n_tiles, F.expr(_z_order("x1", "y1")), "link")
    links = materialize(links.withColumn("tile", F.spark_partition_id()))
    endpoints = links.selectExpr(
        "tile", "is_source", "stack(2, x1, y1, x2, y2) AS (x, y)"
    )
    # Tiles that share a node route updates through the lowest tile id to avoid all-to-all messages.
    boundary_nodes = (
        endpoints.select("tile", "x", "y")
        .distinct()
        .selectExpr("*", "min(tile) OVER (PARTITION BY x, y) AS hub")
        .filter("tile != hub")
        .selectExpr("x", "y", "stack(2, tile, hub, hub, tile) AS (own, tile)")
    )
    nodes_expr = "collect_list(struct(x, y, tile, 0D AS distance))"
    initial_distances = "array_repeat(double('inf'), size(links))"
    return (
        links.groupBy("tile")
        .agg(
            *named_exprs(
                links=f"collect_list(struct(link, {', '.join(EDGE_COLUMNS)}, length))"
            )
        )
        .join(
            boundary_nodes.groupBy("own").agg(*named_exprs(gates=nodes_expr)),
            F.expr("tile = own"),
            "left",
        )
        .join(
            endpoints.filter("is_source")
            .groupBy("tile")
            .agg(*named_exprs(offers=nodes_expr)),
            "tile",
            "left",
        )
        .selectExpr(
            *(
                "tile",
                "links",
                f"{initial_distances} AS tails",
                f"{initial_distances} AS heads",
            ),
            *(f"coalesce({name}, array()) AS {name}" for name in ("gates", "offers")),
        )
    )


def _z_order(x: str, y: str) -> str:
    """Build a Z-order sort key that keeps nearby points together by interleaving cell index bits."""
    return " | ".join(
        f"shiftleft({cell(axis, _Z_ORDER_CELL_SIZE)} & {1 << bit}, {bit + axis_idx})"
        for bit in range(_Z_ORDER_BITS)
        for axis_idx, axis in enumerate((x, y))
    )


def _relax_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Update each tile's distances and replace its incoming `offers` with outgoing ones."""
    for tile in (batch.slice(row, 1) for batch in batches for row in range(len(batch))):
        links, tails, heads, boundary_nodes, incoming = (
            column.flatten() for column in tile.columns[1:]
        )
        coords = np.concatenate(
            [_places(links, "x1", "y1"), _places(links, "x2", "y2")]
        )
        nodes, endpoints = np.unique(coords, return_inverse=True)
        old_dist = np.empty(len(nodes))
        old_dist[endpoints] = np.concatenate([tails, heads])
        new_dist = old_dist.copy()
        np.minimum.at(
            new_dist, nodes.searchsorted(_places(incoming)), incoming.field("distance")
        )
        _relax(
            new_dist,
            np.flatnonzero(new_dist < old_dist),
            endpoints,
            links.field("length").to_numpy(),
        )
        boundary_idx = nodes.searchsorted(_places(boundary_nodes))
        fields = [*boundary_nodes.flatten()[:3], new_dist[boundary_idx]]
        outgoing = pa.StructArray.from_arrays(fields, type=boundary_nodes.type)
        outgoing = outgoing.filter(new_dist[boundary_idx] < old_dist[boundary_idx])
        arrays = [links, *new_dist[endpoints].reshape(2, -1), boundary_nodes, outgoing]
        columns = [
            pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
        ]
        yield pa.record_batch([tile["tile"], *columns], tile.schema.names)


def _relax(
    distances: np.ndarray,
    frontier: np.ndarray,
    endpoints: np.ndarray,
    lengths: np.ndarray,
):
    """Relax edges in place until `distances` converge. `endpoints` lists all tails, then all heads."""
    order = np.argsort(endpoints)
    edge_offsets = np.searchsorted(endpoints[order], np.arange(len(distances) + 1))
    targets = np.roll(endpoints, len(lengths))[order]
    lengths = np.tile(lengths, 2)[order]
    while len(frontier):
        frontier_idx, edge_idx = expand_ranges(
            edge_offsets[frontier], edge_offsets[frontier + 1]
        )
        candidate_dist = distances[frontier[frontier_idx]] + lengths[edge_idx]
        is_shorter = candidate_dist < distances[targets[edge_idx]]
        np.minimum.at(
            distances, targets[edge_idx[is_shorter]], candidate_dist[is_shorter]
        )
        frontier = np.unique(targets[edge_idx[is_shorter]])


def _places(rows: pa.StructArray, x: str = "x", y: str = "y") -> np.ndarray:
    return rows.field(x).to_numpy() + 1j * rows.field(y).to_numpy()
