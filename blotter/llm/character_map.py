"""A byte-level transducer for SentencePiece normalization rules, such as NFKC.

The model stores the rules as a double-array trie whose leaves point into a replacement table. Trie
traversal is vectorized over all character positions, and leftmost-longest matches are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm import ragged
from blotter.llm.words import utf8_bytes

# Bit masks for a 32-bit double-array unit. Bits 10 and above encode the offset to its children.
_LABEL = 0x800000FF
_HAS_LEAF = 1 << 8
_WIDE_OFFSET = 1 << 9
_VALUE = 0x7FFFFFFF
_BATCH_BYTES = 256 << 10


class CharacterMap:
    """Text normalizer backed by a precompiled SentencePiece character map.

    `charsmap` contains the trie size in bytes, the trie, and the NUL-terminated replacements.
    A `protected` string is copied unchanged and overrides any rule starting at the same position.
    """

    def __init__(self, charsmap: bytes, protected: Iterable[str] = ()):
        trie_size = int.from_bytes(charsmap[:4], "little")
        self._units = units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4)
        self._jumps = np.where(units & _WIDE_OFFSET, units >> 10 << 8, units >> 10)
        replacements = bytearray(charsmap[4 + trie_size :])
        self._copies = {}
        for string in sorted(map(str.encode, protected), key=len, reverse=True):
            self._copies[string] = len(replacements)
            replacements += string + b"\0"
        self._protected = re.compile(
            b"(?=(%b))" % b"|".join(map(re.escape, self._copies))
        )
        self._replacements = np.frombuffer(replacements, np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the normalization rules to `texts`, leaving unmatched bytes unchanged."""
        batches = ragged.bounded_slices(
            pc.binary_length(texts).to_numpy(), _BATCH_BYTES
        )
        normalized = [self._rewrite(*utf8_bytes(texts[batch])) for batch in batches]
        return pa.concat_arrays([pa.array([], pa.string()), *normalized])

    def _rewrite(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        starts, ends, repl_offsets = self._matches(data, offsets)
        repl_lengths = (
            self._terminators[np.searchsorted(self._terminators, repl_offsets)]
            - repl_offsets
        )
        # The output alternates between unmatched input spans and replacements.
        span_starts, lengths = np.zeros((2, 2 * len(starts) + 1), np.int64)
        span_starts[2::2], span_starts[1::2] = ends, len(data) + repl_offsets
        lengths[::2], lengths[1::2] = (
            np.append(starts, len(data)) - span_starts[::2],
            repl_lengths,
        )
        output = np.concatenate([data, self._replacements])[
            ragged.concat_ranges(span_starts, lengths)
        ]
        offset_shifts = ragged.lengths_to_offsets(repl_lengths - (ends - starts))
        output_offsets = (
            offsets + offset_shifts[np.searchsorted(starts, offsets)]
        ).astype(np.int32)
        buffers = pa.py_buffer(output_offsets), pa.py_buffer(output)
        return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)

    def _matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and replacement offset of each leftmost-longest match."""
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        ends, repl_offsets = np.zeros((2, len(starts)), np.int64)
        candidates = np.arange(len(starts))
        nodes = np.full(len(starts), self._jumps[0])
        cursors = starts
        while len(candidates):
            nodes = nodes ^ data[cursors]
            units = self._units[nodes]
            active = units & _LABEL == data[cursors]
            nodes = nodes ^ self._jumps[nodes]
            cursors = cursors + 1
            is_match = active & (units & _HAS_LEAF > 0)
            ends[candidates[is_match]], repl_offsets[candidates[is_match]] = (
                cursors[is_match],
                self._units[nodes[is_match]] & _VALUE,
            )
            active &= cursors < text_ends[candidates]
            candidates = candidates[active]
            nodes = nodes[active]
            cursors = cursors[active]
        for text_start, text_end in pairwise(offsets) if self._copies else ():
            for match in self._protected.finditer(data[text_start:text_end].tobytes()):
                candidate = np.searchsorted(starts, text_start + match.start())
                ends[candidate], repl_offsets[candidate] = (
                    text_start + match.end(1),
                    self._copies[match[1]],
                )
        match_indices = np.flatnonzero(ends)
        match_indices = match_indices[
            ragged.select_leftmost_matches(starts[match_indices], ends[match_indices])
        ]
        return starts[match_indices], ends[match_indices], repl_offsets[match_indices]
