"""Ragged arrays, stored as flat values plus `offsets` (each row's start and the last row's end)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all `keys` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return concat_ranges(0, np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row with `ufunc`, returning zero for empty rows."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def count_true_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the non-overlapping matches selected by a greedy left-to-right scan.

    The loop only visits overlapping matches, which are expected to be rare.
    """
    selected, last_end = np.ones(len(starts), bool), 0
    for match_idx in np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1:
        if selected[match_idx - 1]:
            last_end = ends[match_idx - 1]
        selected[match_idx] = starts[match_idx] >= last_end
    return selected


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with total weight at most `limit`. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def batch_arrays(
    arrays: Iterable[np.ndarray], min_rows: int
) -> Iterator[list[np.ndarray]]:
    """Group consecutive arrays into batches of at least `min_rows` rows; the last may be smaller."""
    batch, n_rows = [], 0
    for array in arrays:
        batch.append(array)
        n_rows += len(array)
        if n_rows >= min_rows:
            yield batch
            batch, n_rows = [], 0
    if batch:
        yield batch


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray, limit: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and values of `concat_ranges` in batches of about `limit` values."""
    for batch in bounded_slices(lengths, limit):
        row_idx = np.arange(batch.start, batch.stop)
        yield np.repeat(row_idx, lengths[batch]), concat_ranges(
            starts[batch], lengths[batch]
        )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to values and offsets, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def flat_map_distinct(
    lists: pa.ListArray, func: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map `func` over each row's elements, evaluating each distinct element only once."""
    encoded = lists.flatten().dictionary_encode()
    mapped = func(encoded.dictionary).take(encoded.indices)
    row_offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    return pa.ListArray.from_arrays(mapped.offsets.take(row_offsets), mapped.values)
