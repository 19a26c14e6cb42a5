"""Exact reranking of nearest-neighbour candidates within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from blotter.llm import ragged
from blotter.llm.packed_vectors import VectorSpace

RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_PRODUCTS_PER_BATCH = 1 << 18
_COMPONENTS_PER_BATCH = 1 << 16
# Error bound for dot products from matrix multiplication, relative to the vector norms.
_ROUNDING_TOLERANCE = 1e-12


def rerank(
    candidates: pa.Table, queries: pa.Table, k: int, space: VectorSpace
) -> pa.Table:
    """Return at least the top `k` candidates per query whose `bucket` is in its `buckets`."""
    ids, buckets = candidates["id"].to_numpy(), candidates["bucket"].to_numpy()
    vectors, query_ids = space.matrix(candidates["vector"]), queries["id"].to_numpy()
    query_vectors = space.matrix(queries["vector"]).astype(float)
    if len(excess_idx := _find_excess_duplicates(ids, vectors, k + 1)):
        ids, vectors, buckets = (
            np.delete(array, excess_idx, 0) for array in (ids, vectors, buckets)
        )
    # Over-fetch to allow for self-matches and for multiple vectors with the same id.
    fetch_k = k + 1 + _max_duplicate_count(ids, k + 1)
    query_idx, row_idx = _find_top_k_candidates(
        vectors, buckets, query_vectors, queries["buckets"], fetch_k
    )
    # Sum in a fixed order so that identical vectors get identical scores in any batch or task.
    scores = np.zeros(len(query_idx))
    batch_size = max(_COMPONENTS_PER_BATCH // space.components, 1)
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(query_idx), batch_size)
    ):
        scores[batch] += np.cumsum(
            query_vectors[query_idx[batch]] * vectors[row_idx[batch]], axis=1
        )[:, -1]
    results = pa.table(
        {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": scores}
    )
    order = np.lexsort([ids[row_idx], -scores, query_idx])
    order = order[
        ragged.positions_in_row(ragged.run_offsets(query_idx[order])) < fetch_k
    ]
    return results.take(order[query_ids[query_idx[order]] != ids[row_idx[order]]])


def rerank_batches(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, k: int, space: VectorSpace
) -> Iterator[pa.RecordBatch]:
    """Apply `rerank` one batch at a time to bound memory, keeping a running top `k` per query."""
    top_k = None
    for batch in filter(len, batches):
        results = pd.concat(
            [top_k, rerank(pa.table(batch), queries, k, space).to_pandas()]
        )
        results = results.sort_values(["score", "vec_id"], ascending=[False, True])
        top_k = (
            results.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
        )
    if top_k is not None:
        yield pa.RecordBatch.from_pandas(top_k, preserve_index=False)


def _find_top_k_candidates(
    vectors: np.ndarray,
    buckets: np.ndarray,
    query_vectors: np.ndarray,
    probes: pa.ChunkedArray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and row indices of each query's top `k` dot products, within rounding error."""
    probe_buckets, offsets = ragged.from_lists(probes)
    probe_order = np.argsort(probe_buckets)
    bucket_order = np.argsort(buckets)
    probe_buckets = probe_buckets[probe_order]
    probe_queries = ragged.row_indices(offsets)[probe_order]
    buckets = buckets[bucket_order]
    max_norm = (
        np.einsum("ij,ij->i", vectors, vectors, dtype=float).max(initial=0) ** 0.5
    )
    tolerance = _ROUNDING_TOLERANCE * max_norm * np.linalg.norm(query_vectors, axis=1)
    top_scores = np.full((len(query_vectors), k), -np.inf)
    matches = [(probe_queries[:0], bucket_order[:0], tolerance[:0])]
    for start, stop in pairwise(ragged.run_offsets(probe_buckets)):
        bucket_rows = bucket_order[
            slice(
                *np.searchsorted(
                    buckets, [probe_buckets[start], probe_buckets[start] + 1]
                )
            )
        ]
        candidates = vectors[bucket_rows].astype(float).T
        batch_size = max(_PRODUCTS_PER_BATCH // max(len(bucket_rows), 1), 1)
        for batch_start in range(start, stop, batch_size) if len(bucket_rows) else ():
            batch = probe_queries[batch_start : min(batch_start + batch_size, stop)]
            scores = query_vectors[batch] @ candidates
            top_scores[batch] = np.partition(
                np.hstack([top_scores[batch], scores]), -k, axis=1
            )[:, -k:]
            query_idx, row_idx = np.nonzero(
                scores >= (top_scores[batch, 0] - tolerance[batch])[:, None]
            )
            matches.append(
                (batch[query_idx], bucket_rows[row_idx], scores[query_idx, row_idx])
            )
    query_idx, row_idx, scores = map(np.concatenate, zip(*matches))
    in_top_k = scores >= (top_scores[:, 0] - tolerance)[query_idx]
    return query_idx[in_top_k], row_idx[in_top_k]


def _max_duplicate_count(ids: np.ndarray, count: int) -> int:
    """Count the duplicate rows (beyond the first per id) across the `count` most frequent ids."""
    return int(np.sort(np.unique(ids, return_counts=True)[1] - 1)[-count:].sum())


def _find_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> np.ndarray:
    """Find rows that can be pruned because `max_copies` identical vectors have smaller ids."""
    checksums = vectors.view(np.uint32).sum(axis=1)
    _, inverse, counts = np.unique(checksums, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(counts[inverse] > max_copies)
    vector_bytes = vectors[candidates].view(f"V{vectors.shape[1] * vectors.itemsize}")[
        :, 0
    ]
    ids = ids[candidates]
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort([ids, group_ids])
    order = order[ragged.run_offsets(group_ids[order], ids[order])[:-1]]
    return np.delete(
        candidates,
        order[
            ragged.positions_in_row(ragged.run_offsets(group_ids[order])) < max_copies
        ],
    )
