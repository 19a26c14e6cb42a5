"""Approximate nearest neighbour search by inner product, using multi-probe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes several. Buckets are
partitioned into cells, on which Spark cogroups vectors and queries. Skewed cells are salted on both
sides to bound the vectors and queries per task. Candidates are reranked by exact inner product.

The probe count is tuned on the data: a brute-force search over a sample of queries provides the
ground truth, and the smallest probe count that reaches the target recall is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql import named_exprs
from blotter.llm import ragged
from blotter.llm.cross_polytope import CrossPolytopeHash
from blotter.llm.frames import broadcast_if_small, uniform_hash
from blotter.llm.packed_vectors import VectorSpace, common_precision, pack_vectors
from blotter.llm.reranking import RESULT_SCHEMA, rerank, rerank_batches
from blotter.llm.words import mix64
from blotter.storage.scratch import materialize, materialize_with_metrics

NUM_HASH_TABLES = 8
TARGET_RECALL = 0.96
MAX_TUNING_QUERIES = 200
BUCKET_ROWS = 64
MAX_PROBES = 1024
# Approximate number of vector components per task. Queries add up to a quarter as many.
CELL_COMPONENTS = 4 << 20
# Pad vectors to at least this width, since narrower pseudo-random rotations are too correlated.
_MIN_HASH_WIDTH = 32
_COMPONENTS_PER_BATCH = 1 << 16
# Select expressions that put all vectors and queries in one bucket for brute-force search.
_SINGLE_BUCKET_EXPRS = ("id", "vector", "cell", "0L AS bucket")
_SINGLE_PROBE_EXPRS = ("id", "vector", "cell", "array(0L) AS buckets")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    num_tables: int = NUM_HASH_TABLES,
    target_recall: float = TARGET_RECALL,
    max_tuning_queries: int = MAX_TUNING_QUERIES,
    cell_components: int = CELL_COMPONENTS,
) -> DataFrame:
    """Find the approximate top `k` neighbours of each query by inner product.

    Returns `query_id, rank, vec_id, score`. Both inputs must contain `id_col` and `vector_col`.
    A query never matches its own id. Scores are exact, in double precision, and ties go to the
    smaller id. Queries with too few LSH candidates fall back to brute-force search.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate ids appear once per query,
    with their highest score. Other columns are ignored, and empty input returns no rows.
    """
    precision = common_precision(vector_col, vectors, queries)
    rows, vector_stats = _materialize_with_stats(
        pack_vectors(vectors, id_col, vector_col, precision)
    )
    queries, query_stats = _materialize_with_stats(
        pack_vectors(queries, id_col, vector_col, precision)
    )
    if not vector_stats["rows"] or not query_stats["rows"]:
        return _rank_top_k(rows.sparkSession.createDataFrame([], RESULT_SCHEMA), k)
    num_dims = max(vector_stats["components"], query_stats["components"])
    space = VectorSpace(
        vector_stats["rows"], num_dims, vector_stats["longest"], precision
    )
    cell_rows = max(cell_components // num_dims, 4)
    search = partial(_search_cells, k=k, space=space, cell_rows=cell_rows)

    sample_key = uniform_hash("id") * query_stats["rows"]
    sample = queries.filter(sample_key < 2 * max_tuning_queries + 20).orderBy(
        sample_key, "id"
    )
    sample = sample.limit(max_tuning_queries).selectExpr(*_SINGLE_PROBE_EXPRS).toArrow()
    hashing, num_probes = _tune_lsh(
        _find_exact_neighbours(rows, sample, k, space), space, num_tables, target_recall
    )

    lsh_kwargs = {
        "space": space,
        "hashing": hashing,
        "cells": -(-space.rows // cell_rows),
    }
    indexed_df = rows.select("id", "vector").mapInArrow(
        partial(_index_vectors, **lsh_kwargs),
        "id bigint, vector binary, cells array<bigint>, buckets array<bigint>",
    )
    probes_df = queries.select("id", "vector").mapInArrow(
        partial(_probe_buckets, count=num_probes, **lsh_kwargs),
        "id bigint, vector binary, visits array<struct<cell bigint, buckets array<bigint>>>",
    )
    explode_buckets_expr = "inline(arrays_zip(cells, buckets)) AS (cell, bucket)"
    approx_df = materialize(
        search(
            materialize(indexed_df).selectExpr("id", "vector", explode_buckets_expr),
            materialize(probes_df).selectExpr("id", "vector", "inline(visits)"),
        )
    )
    complete_ids_df = approx_df.filter(F.col("rank") == k).selectExpr("query_id AS id")
    fallback_df, metrics = materialize_with_metrics(
        queries.join(complete_ids_df, "id", "left_anti"), rows="count(*)"
    )
    if not metrics["rows"]:
        return approx_df
    exact_df = search(
        rows.selectExpr(*_SINGLE_BUCKET_EXPRS),
        fallback_df.selectExpr(*_SINGLE_PROBE_EXPRS),
    )
    return approx_df.join(
        complete_ids_df.toDF("query_id"), "query_id", "left_semi"
    ).union(exact_df)


def _materialize_with_stats(packed: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize vectors and collect statistics, adding a constant `cell` for brute-force search."""
    metric_exprs = {
        "rows": "count(*)",
        "components": "max(components)",
        "longest": "max(length)",
    }
    return materialize_with_metrics(
        packed.selectExpr("*", "0L AS cell"), **metric_exprs
    )


def _find_exact_neighbours(
    rows: DataFrame, sample: pa.Table, k: int, space: VectorSpace
) -> pa.Table:
    """Find exact neighbours by brute force, returning `query_id, query, vector` for each match.

    The bounded `sample` is sent to every task to avoid shuffling `rows`.
    """
    candidates_df = rows.selectExpr(*_SINGLE_BUCKET_EXPRS).mapInArrow(
        partial(rerank_batches, queries=sample, k=k, space=space), RESULT_SCHEMA
    )
    top_k_df = broadcast_if_small(_rank_top_k(candidates_df, k), len(sample) * k)
    ground_truth = rows.selectExpr("id AS vec_id", "vector").join(top_k_df, "vec_id")
    ground_truth = ground_truth.dropDuplicates(["query_id", "vec_id"]).toArrow()
    query_indices = pc.index_in(ground_truth["query_id"], sample["id"])
    return ground_truth.append_column("query", sample["vector"].take(query_indices))


def _width(space: VectorSpace) -> int:
    return max(1 << space.components.bit_length(), _MIN_HASH_WIDTH)


def _project_to_unit_sphere(
    packed: pa.Array, space: VectorSpace, is_query: bool
) -> np.ndarray:
    """Map to unit vectors whose angles preserve inner product ranking (Neyshabur and Srebro, 2015)."""
    unit_vectors = np.zeros((len(packed), _width(space)))
    unit_vectors[:, : space.components] = space.matrix(packed)
    if is_query:
        return unit_vectors / np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    unit_vectors /= space.longest
    unit_vectors[:, -1] = np.sqrt(
        np.maximum(1 - np.einsum("ij,ij->i", unit_vectors, unit_vectors), 0)
    )
    return unit_vectors


def _tune_lsh(
    ground_truth: pa.Table, space: VectorSpace, num_tables: int, target_recall: float
):
    """Return the most selective hash and the smallest probe count that reach the target recall."""
    _, first_indices, query_indices = np.unique(
        ground_truth["query_id"], return_index=True, return_inverse=True
    )
    queries = _project_to_unit_sphere(
        ground_truth["query"].take(first_indices), space, is_query=True
    )
    neighbours = _project_to_unit_sphere(ground_truth["vector"], space, is_query=False)
    num_bits = max(
        (space.rows // BUCKET_ROWS).bit_length() - 1, _width(space).bit_length()
    )
    while True:
        hashing = CrossPolytopeHash(_width(space), num_tables, num_bits)
        required_probes = np.full(len(neighbours), MAX_PROBES + 1)
        for table in range(num_tables):
            probed_buckets = hashing.probes(queries, table, MAX_PROBES)[query_indices]
            neighbour_indices, probe_indices = np.nonzero(
                probed_buckets == hashing.buckets(neighbours, table)[:, None]
            )
            required_probes[neighbour_indices] = np.minimum(
                required_probes[neighbour_indices], probe_indices + 1
            )
        num_probes = (
            int(np.quantile(required_probes, target_recall, method="higher"))
            if len(required_probes)
            else 1
        )
        if num_probes <= MAX_PROBES:
            return hashing, num_probes
        num_bits -= 1


def _assign_cells(buckets: np.ndarray, table: int, cells: int) -> np.ndarray:
    return table * cells + (mix64(buckets.view(np.uint64)) % np.uint64(cells)).view(
        np.int64
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], space: VectorSpace
) -> Iterator[pa.RecordBatch]:
    batch_size = max(_COMPONENTS_PER_BATCH // _width(space), 1)
    return (
        batch.slice(offset, batch_size)
        for batch in batches
        for offset in range(0, len(batch), batch_size)
    )


def _index_vectors(
    batches: Iterator[pa.RecordBatch],
    space: VectorSpace,
    hashing: CrossPolytopeHash,
    cells: int,
) -> Iterator[pa.RecordBatch]:
    tables = np.arange(hashing.tables)
    for batch in _slice_batches(batches, space):
        unit_vectors = _project_to_unit_sphere(batch["vector"], space, is_query=False)
        buckets = np.stack(
            [hashing.buckets(unit_vectors, table) for table in tables], axis=1
        )
        offsets = np.arange(len(batch) + 1) * len(tables)
        for name, values in ("cells", _assign_cells(buckets, tables, cells)), (
            "buckets",
            buckets,
        ):
            batch = batch.append_column(name, ragged.to_lists(values.ravel(), offsets))
        yield batch


def _probe_buckets(
    batches: Iterator[pa.RecordBatch],
    space: VectorSpace,
    hashing: CrossPolytopeHash,
    cells: int,
    count: int,
) -> Iterator[pa.RecordBatch]:
    """Compute each query's probe buckets, grouped by cell so it is shuffled to each cell only once."""
    tables = np.arange(hashing.tables)
    for batch in _slice_batches(batches, space):
        unit_vectors = _project_to_unit_sphere(batch["vector"], space, is_query=True)
        buckets = np.stack(
            [hashing.probes(unit_vectors, table, count) for table in tables], axis=1
        )
        cell_ids = _assign_cells(buckets, tables[:, None], cells).ravel()
        query_indices = np.repeat(np.arange(len(batch)), buckets[0].size)
        order = np.lexsort([cell_ids, query_indices])
        group_offsets = ragged.run_offsets(query_indices, cell_ids[order])
        cell_probes = pa.StructArray.from_arrays(
            [
                cell_ids[order[group_offsets[:-1]]],
                ragged.to_lists(buckets.ravel()[order], group_offsets),
            ],
            ["cell", "buckets"],
        )
        offsets = np.searchsorted(
            query_indices[group_offsets[:-1]], np.arange(len(batch) + 1)
        )
        yield batch.append_column("visits", ragged.to_lists(cell_probes, offsets))


def _search_cells(
    rows: DataFrame, queries: DataFrame, k: int, space: VectorSpace, cell_rows: int
) -> DataFrame:
    """Return the top `k` matches for each query among rows whose `bucket` is in its `buckets`."""
    row_splits_df = rows.groupBy("cell").agg(
        *named_exprs(row_parts=f"ceil(count(*) / {1.25 * cell_rows})")
    )
    query_splits_expr = f"ceil(count(*) / {cell_rows // 4})"
    splits_df, metrics = materialize_with_metrics(
        row_splits_df.join(
            queries.groupBy("cell").agg(*named_exprs(query_parts=query_splits_expr)),
            "cell",
        ),
        rows="count(*)",
    )
    splits_df = broadcast_if_small(splits_df, metrics["rows"])
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_keys = ["cell", "row_part", "query_part"]

    def salt_and_group(df: DataFrame, salt_col: str, other_salt_col: str):
        return (
            df.join(splits_df, "cell")
            .selectExpr(
                *df.columns,
                f"pmod(xxhash64(id), bigint({salt_col}s)) AS {salt_col}",
                f"explode(sequence(0L, bigint({other_salt_col}s) - 1)) AS {other_salt_col}",
            )
            .repartition(num_partitions, *group_keys)
            .groupBy(*group_keys)
        )

    groups = salt_and_group(rows, "row_part", "query_part").cogroup(
        salt_and_group(queries, "query_part", "row_part")
    )
    candidates_df = groups.applyInArrow(
        lambda left, right: rerank(left, right, k, space), RESULT_SCHEMA
    )
    return _rank_top_k(candidates_df, k)


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(*named_exprs(score="max(score)"))
        .selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
    )
