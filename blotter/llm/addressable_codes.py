"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level 0 holds every value's first
chunk, level 1 the second chunk of values that have one, and so on. A level's continuation bitmap
marks the entries with more chunks, and an entry's rank (the number of set bits before it) is its
index in the next level. A rank directory makes this lookup constant-time, allowing random access
without decoding adjacent values.

Binary layout (little-endian):

    header     "DAC1", the number of levels (uint32), and each level's width and entries (2 uint32)
    per level  chunks, bit-packed at that width
               continuation bitmap, in blocks of 512 bits        (not on the last level)
               set bits before each block (uint32 per block)     (not on the last level)
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from blotter.llm import ragged

MAGIC = b"DAC1"
# Ensures a chunk fits in a single four-byte read at any bit offset.
MAX_CHUNK_BITS = 24
BLOCK_BITS = 512
_BLOCK_BYTES = BLOCK_BITS // 8
# Reads that start in the same page are coalesced into one.
_PAGE_BYTES = 4096


def encode(values: np.ndarray) -> bytes:
    """Encode `values` as directly addressable codes, using the chunk widths that minimize size."""
    remaining = values.astype(np.uint32)
    widths = compute_optimal_widths(remaining)
    header = [MAGIC, struct.pack("<I", len(widths))]
    body = []
    for level, width in enumerate(widths, 1):
        header.append(struct.pack("<II", width, len(remaining)))
        body.append(_pack_bits(remaining, width))
        if level < len(widths):
            remaining >>= width
            has_next = remaining > 0
            bitmap = np.packbits(
                np.pad(has_next, (0, -len(remaining) % BLOCK_BITS)), bitorder="little"
            )
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_BYTES)
                .sum(axis=1, dtype=np.int64)
            )
            body += [
                bitmap.tobytes(),
                ragged.lengths_to_offsets(popcounts)[:-1].astype("<u4").tobytes(),
            ]
            remaining = remaining[has_next]
    return b"".join(header + body)


def compute_optimal_widths(values: np.ndarray) -> list[int]:
    """Choose each level's chunk width by dynamic programming over the values' bit lengths."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        n_entries = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                n_entries * (high - low + (high < max_bits) * (1 + 32 / BLOCK_BITS))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, min(low + MAX_CHUNK_BITS, max_bits) + 1)
        )
    return best[0][1]


class _Level(NamedTuple):
    width: int
    entries: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class DacReader:
    """Random-access decoder that fetches only the required bytes through `read(start, length)`."""

    def __init__(self, read: Callable[[int, int], bytes]):
        magic, n_levels = struct.unpack("<4sI", read(0, 8))
        if magic != MAGIC:
            raise ValueError("These are not directly addressable codes.")
        self._read = read
        self._levels = []
        offset = 8 + 8 * n_levels
        for width, n_entries in struct.iter_unpack("<II", read(8, 8 * n_levels)):
            bitmap_offset = offset + _packed_size(n_entries, width)
            n_blocks = -(-n_entries // BLOCK_BITS)
            ranks_offset = bitmap_offset + n_blocks * _BLOCK_BYTES
            self._levels.append(
                _Level(width, n_entries, offset, bitmap_offset, ranks_offset)
            )
            offset = ranks_offset + 4 * n_blocks

    def __len__(self) -> int:
        return self._levels[0].entries

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at `positions`. Each costs one chunk read and rank query per level."""
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError("A position lies outside the codes.")
        values = np.zeros(len(positions), np.uint32)
        pending = np.argsort(positions)
        indices = positions[pending].astype(np.int64)
        shift = 0
        for level in self._levels:
            byte_offsets, bit_offsets = np.divmod(indices * level.width, 8)
            words = self._gather(level.chunks_at + byte_offsets, 4).view("<u4")[:, 0]
            chunks = (words >> bit_offsets.astype(np.uint32)) & ((1 << level.width) - 1)
            values[pending] |= chunks << shift
            if level is not self._levels[-1]:
                has_next, ranks = self._rank(level, indices)
                pending = pending[has_next]
                indices = ranks[has_next]
                shift = shift + level.width
        return values

    def between(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """Decode the values in `[start, stop)`. Their chunks are contiguous on every level."""
        if start == stop:
            return np.zeros(0, np.uint32)
        level, n_skipped = self._levels[depth], start % 8
        count = n_skipped + stop - start
        chunk_offset = level.chunks_at + start // 8 * level.width
        packed = self._read(chunk_offset, _packed_size(count, level.width))
        values = _unpack_bits(packed, level.width, count)[n_skipped:]
        if level is not self._levels[-1]:
            bitmap = np.frombuffer(
                self._read(level.bitmap_at + start // 8, -(-count // 8)), "u1"
            )
            bits = np.unpackbits(bitmap, bitorder="little")[n_skipped:count]
            pending = np.flatnonzero(bits.view(bool))
            next_start = int(self._rank(level, np.array([start]))[1][0])
            high_bits = self.between(next_start, next_start + len(pending), depth + 1)
            values[pending] |= high_bits << level.width
        return values

    def _rank(
        self, level: _Level, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the continuation bit and exclusive rank at each of the ascending `indices`."""
        blocks, bit_offsets = np.divmod(indices, BLOCK_BITS)
        block_ranks = self._gather(level.ranks_at + 4 * blocks, 4).view("<u4")[:, 0]
        words = self._gather(
            level.bitmap_at + _BLOCK_BYTES * blocks, _BLOCK_BYTES
        ).view("<u8")
        word_index = np.arange(len(indices)), bit_offsets // 64
        prefix_popcounts = np.bitwise_count(words).cumsum(axis=1, dtype=np.int64)[
            word_index
        ]
        shifted = words[word_index] >> (bit_offsets % 64).astype(np.uint64)
        return shifted & 1 == 1, block_ranks + prefix_popcounts - np.bitwise_count(
            shifted
        )

    def _gather(self, offsets: np.ndarray, length: int) -> np.ndarray:
        """Read `length` bytes at each of the ascending `offsets`."""
        result = np.empty((len(offsets), length), np.uint8)
        page_bounds = ragged.run_offsets(offsets // _PAGE_BYTES)
        for page in map(slice, page_bounds[:-1], page_bounds[1:]):
            first = int(offsets[page][0])
            last = int(offsets[page][-1])
            data = np.frombuffer(self._read(first, last - first + length), np.uint8)
            result[page] = data[offsets[page, None] - first + np.arange(length)]
        return result


def _packed_size(n_entries: int, width: int) -> int:
    """Return the byte size: `width` per eight chunks, plus padding for a final four-byte read."""
    return -(-n_entries // 8) * width + 3


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    packed = np.zeros(_packed_size(len(values), width), np.uint8)
    for lane in range(8):
        byte_offset, bit_offset = divmod(lane * width, 8)
        shifted = (values[lane::8] & ((1 << width) - 1)) << bit_offset
        for byte in range(-(-(bit_offset + width) // 8)):
            target = packed[byte_offset + byte :: width][: len(shifted)]
            target |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def _unpack_bits(packed: bytes, width: int, count: int) -> np.ndarray:
    chunks = np.empty((-(-count // 8), 8), np.uint32)
    for lane in range(8):
        byte_offset, bit_offset = divmod(lane * width, 8)
        words = np.ndarray(len(chunks), "<u4", packed, byte_offset, (width,))
        chunks[:, lane] = (words >> bit_offset) & ((1 << width) - 1)
    return chunks.ravel()[:count]
