"""Tests for cross-polytope hashing and nearest neighbour recall against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from blotter.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from blotter.llm.neighbours import nearest_neighbours
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def validate_and_compute_recall(
    results: list[tuple], vectors: np.ndarray, queries: range, k: int
) -> float:
    """Validate the ranks and scores of sorted results and return recall@k against brute force."""
    vectors, hits = vectors.astype(float), 0
    assert [row[:2] for row in results] == [
        (q, rank + 1) for q in queries for rank in range(k)
    ]
    for i, query in enumerate(queries):
        *_, ids, scores = zip(*results[i * k : i * k + k])
        dot_products = (vectors * vectors[query]).sum(axis=1)
        assert scores == pytest.approx(dot_products[list(ids)], rel=1e-12)
        assert list(ids) == [
            vec_id for _, vec_id in sorted(zip(-np.array(scores), ids))
        ]
        dot_products[query] = -math.inf
        hits += len(set(ids) & set(np.argsort(-dot_products, kind="stable")[:k]))
    return hits / len(results)


def test_fast_transform_matches_hadamard_matrix():
    matrix = [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    assert hadamard_transform(np.eye(16)).tolist() == matrix


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    hasher = CrossPolytopeHash(width=8, tables=2, bits=10)
    vectors = np.random.default_rng(0).normal(size=(20, 8))
    probes = hasher.probes(vectors, 1, 5000)
    assert (probes[:, 0] == hasher.buckets(vectors, 1)).all()
    assert (np.sort(probes) == np.arange(1024)).all()
    assert (hasher.probes(vectors, 1, 30) == probes[:, :30]).all()


@pytest.mark.parametrize("cell_components", [8000, 4 << 20])
def test_recall_with_varying_norms_and_duplicate_vectors(spark, cell_components):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(6000, 12)) * rng.uniform(0.5, 2, (6000, 1))).astype(
        np.float32
    )
    vectors[::3] = 2
    df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    queries = df.filter("vec_id % 20 = 0")
    results = nearest_neighbours(df, queries, 10, cell_components=cell_components)
    results = collect_sorted_rows(results)
    assert validate_and_compute_recall(results, vectors, range(0, 6000, 20), 10) >= 0.9
    assert [row[2] for row in results[:10]] == list(range(3, 33, 3))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    valid_rows = [
        (0, [1, 0]),
        (1, [-1, 0]),
        (3, [2]),
        (2, [2, 5, 1]),
        (2, [2, 5, 1]),
        (2, [1, 1]),
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows), "id", "vector", "score", "rank"
    )
    result_df = nearest_neighbours(df, df.filter("vec_id NOT BETWEEN 1 AND 3"), 20)
    assert collect_sorted_rows(result_df) == [(0, 1, 2, 2), (0, 2, 3, 2), (0, 3, 1, -1)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = make_df(spark, VECTOR_SCHEMA, rows)
    assert nearest_neighbours(df, df, 5).count() == 0


def test_preserves_double_precision_with_single_precision_queries(spark):
    rows = [(1, [1.0, 0.0]), (2, [1 + 1e-12, 0.0])]
    df = make_df(spark, "vec_id bigint, embedding array<double>", rows)
    result_df = nearest_neighbours(df, make_df(spark, VECTOR_SCHEMA, [(0, [1.0])]), 2)
    assert [tuple(row) for row in result_df.orderBy("rank").collect()] == [
        (0, 1, 2, 1 + 1e-12),
        (0, 2, 1, 1.0),
    ]


def test_duplicate_rows_yield_distinct_neighbours(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 12)).astype(np.float32)
    df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())) * 2)
    results = collect_sorted_rows(
        nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10)
    )
    assert validate_and_compute_recall(results, vectors, range(0, 600, 20), 10) >= 0.9
