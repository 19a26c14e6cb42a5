"""Vectorised index-level and answer-level skipping for exact set similarity joins.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join",
2017: `probe_posting_lists` skips entries within posting lists, and `Cell.distances` incrementally
computes the distances for a group of similar sets from a shared pivot set.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from blotter.llm import ragged


class JaccardThreshold:
    """Filter bounds for a minimum Jaccard similarity, assuming a global token order."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        self._shared, self._all = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )

    def links(self, sizes: np.ndarray, other_sizes: np.ndarray, distances: np.ndarray):
        """Check in exact arithmetic if sets differing by `distances` tokens meet the threshold."""
        total_sizes = sizes + other_sizes
        return self._all * (total_sizes - distances) >= self._shared * (
            total_sizes + distances
        )

    def keeps_together(self, sizes: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Check whether each set is close enough to a pivot to match all sets at least as close."""
        return self.links(sizes, sizes, 2 * distances)

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of leading tokens to index for each set."""
        return sizes - self._least_overlap(sizes) + self.least_shared(sizes)

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum prefix overlap with any similar set of equal or greater size.

        An overlap of one is sufficient for correctness. Each additional token lengthens the prefix
        by one but prunes more false-positive candidates.
        """
        return np.minimum(4 + sizes // 64, self._least_overlap(sizes))

    def reach(self, sizes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the maximum candidate size for which each position can count as prefix overlap."""
        overlap = sizes - np.maximum(positions - self.least_shared(sizes) + 1, 0)
        return overlap * (self._shared + self._all) // self._shared - sizes

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self._shared // self._all)


def probe_posting_lists(
    tokens: np.ndarray, sizes: np.ndarray, size_bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (later, earlier) entry pairs that share a token and satisfy each other's size bound.

    Entries must be sorted by token, size and position (that is, by descending size bound). Entries
    with the same token and size form a block. A probe skips a block if its first entry fails the
    positional filter, and otherwise scans it up to the first entry that fails.
    """
    stride = int(max(size_bounds.max(), sizes.max())) + 1
    block_offsets = ragged.run_offsets(tokens, sizes)
    list_ids = ragged.row_indices(ragged.run_offsets(tokens))
    block_ids = ragged.row_indices(block_offsets)
    running_max_bounds = np.maximum.accumulate(
        (list_ids * stride + size_bounds)[block_offsets[:-1]]
    )
    start_blocks = np.searchsorted(running_max_bounds, list_ids * stride + sizes)
    block_keys = (list_ids * stride + sizes)[block_offsets[:-1]]
    end_blocks = np.searchsorted(
        block_keys, list_ids * stride + np.minimum(sizes, size_bounds), "right"
    )
    position_keys = block_ids * stride - size_bounds
    for probe, block in ragged.expand_ranges(
        start_blocks, (end_blocks - start_blocks).clip(0)
    ):
        scan_ends = np.searchsorted(
            position_keys, block * stride - sizes[probe], "right"
        )
        counts = np.minimum(scan_ends, probe) - block_offsets[block]
        for scan_idx, entry in ragged.expand_ranges(block_offsets[block], counts):
            yield probe[scan_idx], entry


class Cell(NamedTuple):
    """A group of similar sets, delta-encoded against a pivot set.

    Member `changed_by[i]` adds token `changes[i]` if the pivot lacks it, and removes it otherwise.
    Both `pivot` and `changes` are sorted.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    changes: np.ndarray
    changed_by: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        copies: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
    ):
        """Build a cell, choosing pivot tokens by majority vote to minimise the number of deltas."""
        unique_tokens, inverse, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_majority = 2 * counts > len(ids)
        members = ragged.row_indices(offsets)
        pivot = unique_tokens[is_majority]
        in_pivot = is_majority[inverse]
        is_missing = np.ones((len(ids), len(pivot)), bool)
        is_missing[
            members[in_pivot], (np.cumsum(is_majority) - 1)[inverse[in_pivot]]
        ] = False
        missing_member_idx, missing_token_idx = np.nonzero(is_missing)
        changes = np.concatenate([tokens[~in_pivot], pivot[missing_token_idx]])
        order = np.argsort(changes)
        changed_by = np.concatenate([members[~in_pivot], missing_member_idx])[order]
        return cls(ids, copies, np.diff(offsets), pivot, changes[order], changed_by)

    def distances(self, other: Cell) -> np.ndarray:
        """Return the symmetric difference size between each member and each member of `other`.

        Only the pivots are compared in full. Each of a member's deltas then adjusts its distances
        by one, except to members of `other` that have the same delta.
        """
        pivot_diff = np.setxor1d(self.pivot, other.pivot, assume_unique=True)
        signs, other_signs = (
            1 - 2 * _matches(pivot_diff, cell.changes)[1] for cell in (self, other)
        )
        distances = np.add.outer(
            np.bincount(self.changed_by, signs, len(self.ids)).astype(np.int64)
            + len(pivot_diff),
            np.bincount(other.changed_by, other_signs, len(other.ids)).astype(np.int64),
        )
        for change_idx, other_idx in ragged.expand_ranges(
            *_matches(other.changes, self.changes)
        ):
            pair_idx = (
                self.changed_by[change_idx] * len(other.ids)
                + other.changed_by[other_idx]
            )
            np.subtract.at(distances.reshape(-1), pair_idx, 2 * signs[change_idx])
        return distances

    def links(self, other: Cell, threshold: JaccardThreshold) -> np.ndarray:
        """Return (id, minimum reachable id, linked document count) rows for both cells.

        Members without links are omitted. When a cell is compared with itself, a member's own
        duplicates are not counted.
        """
        adjacency = threshold.links(
            self.sizes[:, None], other.sizes, self.distances(other)
        )
        sentinel = np.iinfo(np.int64).max
        labels = self.ids
        other_labels = other.ids
        while adjacency.any():
            other_labels = np.minimum(
                other_labels, np.where(adjacency, labels[:, None], sentinel).min(axis=0)
            )
            neighbour_labels = np.where(adjacency, other_labels, sentinel).min(axis=1)
            if (neighbour_labels >= labels).all():
                break
            labels = np.minimum(labels, neighbour_labels)
        rows = np.stack([self.ids, labels, adjacency @ other.copies], axis=1)
        if other is self:
            rows[:, 2] -= self.copies
        else:
            rows = np.vstack(
                [
                    rows,
                    np.stack(
                        [other.ids, other_labels, self.copies @ adjacency], axis=1
                    ),
                ]
            )
        return rows[rows[:, 2] > 0]

    def clique(self, threshold: JaccardThreshold) -> int | None:
        """Return the pivot's checksum if all members are near enough to form a clique, else None."""
        distances = np.bincount(self.changed_by, minlength=len(self.ids))
        is_clique = threshold.keeps_together(self.sizes, distances).all()
        return int(self.pivot.sum()) if is_clique else None


def _matches(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each key in a sorted array."""
    starts = np.searchsorted(sorted_values, keys)
    return starts, np.searchsorted(sorted_values, keys, "right") - starts
