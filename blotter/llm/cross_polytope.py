"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

Each unit vector is pseudo-randomly rotated by three rounds of sign flips and fast Hadamard
transforms, then hashed to the nearest signed axis. Each table concatenates several hashes into one
bucket id. The last hash uses fewer axes if needed to fit the requested number of bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_ROUNDS = 3


class CrossPolytopeHash:
    """LSH with `2 ** bits` buckets per table. The vector `width` must be a power of two."""

    def __init__(self, width: int, tables: int, bits: int, seed: int = 0):
        self.tables, self.bits = tables, bits
        n_full_hashes, remaining_bits = divmod(bits, width.bit_length())
        self._axes = [width] * n_full_hashes + [1 << remaining_bits >> 1] * (
            remaining_bits > 0
        )
        shape = tables, len(self._axes), _ROUNDS, width, 1
        self._signs = (
            np.random.default_rng(seed).choice(np.float32([-1, 1]), shape) / width**0.5
        )

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's bucket id in the given hash table."""
        buckets = np.zeros(len(vectors), np.int64)
        for projections in self._closeness(vectors, table):
            buckets = buckets * projections.shape[1] + projections.argmax(axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, table: int, count: int) -> np.ndarray:
        """Return up to `count` buckets to probe for each vector's neighbours, highest score first.

        A bucket's score is the sum of the vector's projections onto the bucket's axes.
        """
        buckets, scores = np.zeros((len(vectors), 1), np.int64), np.zeros(
            (len(vectors), 1), "f4"
        )
        for projections in self._closeness(vectors, table):
            top_axes = np.argsort(-projections, axis=1)[:, :count]
            # Prune by rank: i * j - 1 other pairs dominate the i-th best prefix and j-th best axis.
            ranks = (
                np.arange(1, ranked.shape[1] + 1) for ranked in (buckets, top_axes)
            )
            prefix_idx, axis_idx = np.nonzero(np.multiply.outer(*ranks) <= count)
            scores = (
                scores[:, prefix_idx]
                + np.take_along_axis(projections, top_axes, axis=1)[:, axis_idx]
            )
            buckets = (
                buckets[:, prefix_idx] * projections.shape[1] + top_axes[:, axis_idx]
            )
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            buckets, scores = (
                np.take_along_axis(array, top_k, axis=1) for array in (buckets, scores)
            )
        return buckets

    def _closeness(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each hash in the table, yield the rotated vectors' projections onto the signed axes."""
        for n_axes, signs_by_round in zip(self._axes, self._signs[table]):
            rotated = np.array(vectors.T, np.float32, order="C")
            for signs in signs_by_round:
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the unnormalized Walsh-Hadamard transform of each column in `n log n` additions."""
    shape, stride = columns.shape, 1
    while stride < shape[0]:
        pairs = columns.reshape(shape[0] // (2 * stride), 2, stride * shape[1])
        columns = np.empty_like(pairs)
        np.add(pairs[:, 0], pairs[:, 1], out=columns[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=columns[:, 1])
        stride *= 2
    return columns.reshape(shape)
