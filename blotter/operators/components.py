"""Connected components by iterative local contraction.

Each task contracts the components within its own partition. Only edges between those local
components remain for the next iteration, so the graph shrinks by at least a constant factor per
iteration regardless of its diameter (Lacki, Mirrokni and Wlodarczyk, "Connected Components at
Scale via Local Contractions", 2018). Edges per task are bounded, even for high-degree nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.functions.sql import named_exprs
from blotter.operators.joins import lookup_join
from blotter.storage.scratch import materialize, materialize_with_metrics

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `node, component` for each node connected to another by `edges` (bigint `a, b`).

    The component id is the id of an arbitrary node in that component.
    """
    edges, metrics = materialize_with_metrics(
        edges.selectExpr("a", "b").filter("a != b"), links="count(*)"
    )
    contractions = []
    while metrics["links"] > edges_per_task:
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        partitioned_edges = symmetric_edges.repartitionByRange(
            math.ceil(2 * metrics["links"] / edges_per_task), "a", "b"
        )
        # A node is in at most one local component per task, which bounds the collect_set size.
        nodes = materialize(
            _local_components(partitioned_edges, seed=len(contractions))
            .groupBy("node")
            .agg(*named_exprs(chosen="min(component)", pieces="collect_set(component)"))
        )
        contractions.append(nodes.select("node", "chosen"))
        contracted_edges = nodes.selectExpr(
            "explode(pieces) AS a", "chosen AS b"
        ).filter("a != b")
        edges, metrics = materialize_with_metrics(
            contracted_edges.distinct(), links="count(*)"
        )
    # The remaining graph is small enough for a single task.
    components = _local_components(edges.coalesce(1), seed=len(contractions))
    for contraction in reversed(contractions):
        parent_components = components.selectExpr("node AS chosen", "component")
        components = lookup_join(contraction, parent_components, ["chosen"]).selectExpr(
            "node", "coalesce(component, chosen) AS component"
        )
    return components


def connected_components_by_group(
    edges: DataFrame, group_cols: Sequence[str], skew_condition: str | None
) -> DataFrame:
    """Compute connected components when no edge crosses the groups defined by `group_cols`.

    Non-skewed groups are solved within their partition after a single shuffle. Only groups that
    match `skew_condition`, if given, use iterative contraction.
    """
    if skew_condition is None:
        return _local_components(
            edges.repartition(*group_cols).select("a", "b"), seed=0
        )
    non_skewed = connected_components_by_group(
        edges.filter(f"NOT ({skew_condition})"), group_cols, None
    )
    return non_skewed.unionByName(connected_components(edges.filter(skew_condition)))


def with_component(
    items: DataFrame, id_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add each item's component id as `output_col`. Items without edges use their own id."""
    components = components.selectExpr(f"node AS {id_col}", "component AS _found")
    return (
        items.join(components, id_col, "left")
        .selectExpr("*", f"coalesce(_found, {id_col}) AS {output_col}")
        .drop("_found")
    )


def group_by_shared_values(
    df: DataFrame, id_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Group items that are transitively connected by equal `key_cols`. Null keys never match.

    Returns one row per item with `group_id`, the minimum id in its group, and `group_size`. Each
    item is connected only to the minimum id with the same key, rather than pairwise, so a hot key
    produces just one edge per item.
    """
    min_ids = df.groupBy(*key_cols).agg(*named_exprs(b=f"min({id_col})"))
    edges = lookup_join(df, min_ids, key_cols, "inner").selectExpr(
        f"{id_col} AS a", "b"
    )
    items = df.select(id_col).distinct()
    members = materialize(
        with_component(items, id_col, connected_components(edges), "component")
    )
    groups = members.groupBy("component").agg(
        *named_exprs(group_id=f"min({id_col})", group_size="count(*)")
    )
    return lookup_join(members, groups, ["component"], "inner").drop("component")


def _local_components(edges: DataFrame, seed: int) -> DataFrame:
    return edges.mapInArrow(
        partial(_union_find, seed=seed), "node bigint, component bigint"
    )


def _union_find(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition. All tasks pick roots by the same pseudo-random priority."""
    endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not endpoints:
        return
    nodes, inverse = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    priority_order = np.argsort(_hash_ids(nodes, seed))
    nodes = nodes[priority_order]
    a, b = np.argsort(priority_order)[inverse].reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})


def _hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    mixed = ids.astype(np.uint64)
    for factor in np.random.default_rng(seed).integers(
        1 << 63, size=2, dtype=np.uint64
    ):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * (factor | np.uint64(1))
    return mixed
