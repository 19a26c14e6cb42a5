"""Vectorised character, word and word n-gram operations on the UTF-8 bytes of a text batch."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from blotter.llm import ragged

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of the words in `data`. Text `i` has spans `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def heads(self) -> np.ndarray:
        """Return up to eight leading bytes of each word, packed into a uint64."""
        return self._read(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of all bytes of each word."""
        lengths = self.lengths
        word_hashes = mix64(self.heads()) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(lengths > 8)
        offsets = ragged.lengths_to_offsets((lengths[long_words] - 1) // 8)
        word_idx = long_words[ragged.row_indices(offsets)]
        byte_offsets = 8 + 8 * ragged.positions_in_row(offsets)
        chunks = self._read(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        chunk_hashes = mix64(
            mix64(chunks) + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64
        )
        word_hashes[long_words] += ragged.reduce_rows(np.add, chunk_hashes, offsets)
        return word_hashes

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sliding_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return sliding_windows[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def utf8_widths(codepoints: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return 1 + np.searchsorted([0x80, 0x800, 0x10000], codepoints, "right")


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return each byte's character class, calling `classify` once per distinct character."""
    ascii_classes = bytes(classify(chr(codepoint)) for codepoint in range(128))
    classes = np.frombuffer(
        bytearray(data).translate(ascii_classes + bytes(128)), np.uint8
    )
    non_ascii_idx = np.flatnonzero(data >= 128)
    codes, distinct = pd.factorize(code_points(data[non_ascii_idx]))
    non_ascii_classes = np.array(
        [classify(chr(codepoint)) for codepoint in distinct], np.uint8
    )
    classes[non_ascii_idx] = np.repeat(
        non_ascii_classes[codes], utf8_widths(distinct)[codes]
    )
    return classes


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> pa.ListArray:
    """Split each text before every byte where `split_mask` is true."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(part_offsets) - 1, pa.py_buffer(part_offsets), pa.py_buffer(data)
    )
    return ragged.to_lists(parts, np.searchsorted(part_offsets, offsets))


def find_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    """Find the maximal runs of bytes within each text where `word_mask` is true."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & word_mask)
    ends = np.flatnonzero(is_boundary[1:] & word_mask) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each row's word n-grams, in order.

    A row with fewer than `n` words yields one n-gram of all its words; an empty row yields none.
    """
    lengths = np.diff(offsets)
    # Zero-pad each row so that n-grams do not cross row boundaries.
    starts = offsets[:-1] + (n - 1) * np.arange(len(lengths))
    padded = np.zeros(len(hashes) + (n - 1) * (len(lengths) + 1), np.uint64)
    padded[ragged.concat_ranges(starts, lengths)] = hashes
    ngrams = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        ngrams *= GOLDEN_RATIO_64
        ngrams += padded[shift : shift + len(ngrams)]
    counts = np.maximum(lengths - n + 1, lengths > 0)
    return mix64(
        ngrams[ragged.concat_ranges(starts, counts)]
    ), ragged.lengths_to_offsets(counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed
