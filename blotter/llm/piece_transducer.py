"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

The transducer is the composition of:

- the normaliser, which applies the model's `character_map`, prepends a space to the text and
  maps every space to U+2581;
- the closure of a trie that maps characters to pieces, each weighted by its negated score;
- byte fallback, a high-cost arc from any out-of-vocabulary character to its byte pieces (models
  without byte fallback emit one unknown piece for each run of such characters);
- user-defined pieces, which the normaliser preserves, unigram models favour and BPE never merges;
- for BPE models, the `MergeOrderAcceptor`, whose state is the previous piece.

Composing a text with it gives an acyclic lattice whose shortest path is the encoding. Scores
alone would not reproduce BPE, which merges greedily. However, a piece sequence is a valid BPE
encoding if and only if every adjacent pair is (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023), so the acceptor assigns infinite weight to all invalid pairs.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm import ragged
from blotter.llm.character_map import CharacterMap
from blotter.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from blotter.llm.words import code_points, split_texts, utf8_bytes, utf8_widths

# Added to the maximum piece weight to get the weight of an out-of-vocabulary character.
FALLBACK_PENALTY = 10.0
# Score of a user-defined piece per byte, excluding the first byte.
USER_DEFINED_BONUS = 0.1
_BYTES_PER_LATTICE = 128 << 10
_NO_MERGE_COST = np.inf
_PAIR_CACHE_SIZE = 1_000_003


class Lattice(NamedTuple):
    """Arcs between character positions, each emitting one piece."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray


class PieceTransducer:
    """SentencePiece encoder that is compiled once from a model and reused across texts."""

    def __init__(self, model: PieceModel):
        normal = model.ids_of(NORMAL)
        user_defined = model.ids_of(USER_DEFINED)
        ids = normal | user_defined
        if any(character not in ids for character in set("".join(normal))):
            raise ValueError("Every character of a piece must be a piece itself.")
        self._adds_prefix = model.adds_prefix
        self._squeezes_spaces = model.squeezes_spaces
        rules = model.character_map
        self._character_map = CharacterMap(rules, user_defined) if rules else None
        self._spans_words = SPACE not in ids or any(
            SPACE in piece.lstrip(SPACE) for piece in ids
        )

        # Trie state 0 is the root, and transition `n` leads to state `n + 1`.
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._states = len(states)
        self._transitions = pd.Index(
            [
                ord(prefix[-1]) * self._states + states[prefix[:-1]]
                for prefix in prefixes[1:]
            ]
        )
        self._outputs = np.array([ids.get(prefix, -1) for prefix in prefixes], np.int32)

        self._fallback = len(model.pieces)
        max_weight = -min(model.scores[piece_id] for piece_id in normal.values())
        self._weights = np.append(
            np.negative(model.scores), max_weight + FALLBACK_PENALTY
        )
        for piece, piece_id in user_defined.items():
            self._weights[piece_id] = -USER_DEFINED_BONUS * (len(piece.encode()) - 1)
        byte_ids = model.ids_of(BYTE)
        self._unknown = model.types.index(UNKNOWN)
        self._byte_ids = None
        if model.falls_back_to_bytes:
            self._byte_ids = np.int32(
                [byte_ids[f"<0x{byte:02X}>"] for byte in range(256)]
            )
        self._merge_order, self._frozen = None, []
        if model.is_bpe:
            mergeable = {
                piece: piece_id
                for piece, piece_id in normal.items()
                if normal.keys() >= set(piece)
            }
            self._merge_order = MergeOrderAcceptor(mergeable, model.scores)
            self._frozen = list(user_defined.values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as the piece ids along the shortest path through its lattice.

        If no piece spans a word boundary, words can be encoded independently, so each distinct
        word is encoded only once.
        """
        data, offsets = utf8_bytes(self._normalise(texts))
        is_space = data == ord(" ")
        is_word_start = is_space & ~np.roll(is_space, 1) & (not self._spans_words)
        return ragged.flat_map_distinct(
            split_texts(data, offsets, is_word_start), self._encode_words
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        is_empty = pc.equal(texts, "")
        if self._character_map:
            texts = self._character_map.rewrite(texts)
        if self._squeezes_spaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
            texts = pc.utf8_rtrim(texts, f" {SPACE}")
            is_empty = pc.equal(texts, "")
        if self._adds_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(is_empty, "", " "), texts, ""
            )
        return pc.replace_substring(texts, SPACE, " ")

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        batches = ragged.bounded_slices(
            pc.binary_length(words).to_numpy(), _BYTES_PER_LATTICE
        )
        encoded = [self._transduce(*utf8_bytes(words[batch])) for batch in batches]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded])

    def _transduce(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        chars = code_points(data).astype(np.int64)
        byte_offsets = ragged.lengths_to_offsets(utf8_widths(chars))
        word_offsets = np.searchsorted(byte_offsets, offsets)
        lattice = self._compose(
            np.where(chars == ord(" "), ord(SPACE), chars), word_offsets
        )
        if self._frozen:
            lattice = self._freeze(lattice, len(chars))
        sources, targets, pieces = self._shortest_path(lattice, len(chars))
        is_fallback = pieces == self._fallback
        if self._byte_ids is None:
            counts = ~(is_fallback & np.roll(is_fallback, 1)) | np.isin(
                sources, word_offsets
            )
            ids = np.where(is_fallback, self._unknown, pieces)[counts]
        else:
            counts = np.where(
                is_fallback, byte_offsets[targets] - byte_offsets[sources], 1
            )
            ids = np.repeat(pieces, counts)
            byte_idx = ragged.concat_ranges(
                byte_offsets[sources[is_fallback]], counts[is_fallback]
            )
            ids[ids == self._fallback] = self._byte_ids[data[byte_idx]]
        return ragged.to_lists(
            ids,
            ragged.lengths_to_offsets(counts)[np.searchsorted(sources, word_offsets)],
        )

    def _compose(self, chars: np.ndarray, words: np.ndarray) -> Lattice:
        """Build the lattice by walking the trie from all positions at once, up to each word end."""
        word_ends = np.repeat(words[1:], np.diff(words))
        sources = np.arange(len(chars))
        states = np.zeros(len(chars), np.int64)
        arcs, length = [], 1
        while len(sources):
            labels = chars[sources + (length - 1)]
            states = self._transitions.get_indexer(labels * self._states + states) + 1
            pieces = self._outputs[states]
            if length == 1:
                pieces[pieces < 0] = self._fallback
            matched = np.flatnonzero(pieces >= 0)
            arcs.append((sources[matched], sources[matched] + length, pieces[matched]))
            active = np.flatnonzero(
                (states > 0) & (sources + length < word_ends[sources])
            )
            sources = sources[active]
            states = states[active]
            length = length + 1
        return Lattice(*map(np.concatenate, zip(*arcs)))

    def _freeze(self, lattice: Lattice, n_chars: int) -> Lattice:
        """Select leftmost-longest user-defined pieces and drop all other arcs that overlap them."""
        sources, targets, pieces = lattice
        frozen = np.flatnonzero(np.isin(pieces, self._frozen))
        frozen = frozen[np.lexsort([-targets[frozen], sources[frozen]])]
        frozen = frozen[
            ragged.select_leftmost_matches(sources[frozen], targets[frozen])
        ]
        covered = np.zeros(n_chars, bool)
        covered[
            ragged.concat_ranges(sources[frozen], targets[frozen] - sources[frozen])
        ] = True
        covered_before = ragged.lengths_to_offsets(covered)
        keep_mask = covered_before[sources] == covered_before[targets]
        keep_mask[frozen] = True
        return Lattice(sources[keep_mask], targets[keep_mask], pieces[keep_mask])

    def _shortest_path(self, lattice: Lattice, n_chars: int) -> Lattice:
        """Find the shortest path by relaxing arcs in topological order, then backtracking.

        Positions that no arc spans split the lattice into segments, which are solved in lockstep.
        BPE has one encoding per prefix, so each position has a single active acceptor state.
        """
        span_start_counts = np.bincount(lattice.sources + 1, minlength=n_chars + 1)
        boundaries = np.flatnonzero(
            np.cumsum(span_start_counts - np.bincount(lattice.targets)) == 0
        )
        depths = ragged.positions_in_row(boundaries)
        arc_depths = depths[lattice.targets - 1].astype(
            np.min_scalar_type(depths.max())
        )
        order = np.argsort(arc_depths, kind="stable")
        sources, targets, pieces = (field[order] for field in lattice)
        # Every segment starts from position 0, with zero cost and no previous piece.
        origins = np.where(depths[sources] == 0, 0, sources)
        weights = self._weights[pieces]
        distance = np.full(n_chars + 1, _NO_MERGE_COST)
        best_arc = np.zeros(n_chars + 1, np.int64)
        distance[0], prev_pieces = 0.0, np.full(n_chars + 1, self._fallback)
        for start, stop in pairwise(ragged.run_offsets(arc_depths[order]).tolist()):
            origin = origins[start:stop]
            target = targets[start:stop]
            piece = pieces[start:stop]
            path_cost = distance[origin] + weights[start:stop]
            if self._merge_order:
                path_cost += self._merge_order.weights(prev_pieces[origin], piece)
            np.minimum.at(distance, target, path_cost)
            # Ties go to the path with the longest final piece, because it is assigned last.
            (best,) = (path_cost == distance[target]).nonzero()
            best_targets = target[best]
            best_arc[best_targets], prev_pieces[best_targets] = (
                start + best,
                piece[best],
            )

        on_path = np.zeros(n_chars + 1, bool)
        positions = boundaries[1:]
        while len(positions):
            on_path[positions] = True
            positions = origins[best_arc[positions]]
            positions = positions[positions > 0]
        path = best_arc[on_path]
        return Lattice(sources[path], targets[path], pieces[path])


class MergeOrderAcceptor:
    """Acceptor for the piece sequences that greedy BPE can produce. Arcs are computed lazily.

    Stores each piece's merge history, obtained by running BPE on its characters. Each step records
    the first and last symbols before the merge, and the merge cost.
    """

    def __init__(self, ids: dict[str, int], scores: list[float]):
        self._size = len(scores) + 1
        costs = {piece: -scores[piece_id] for piece, piece_id in ids.items()}
        histories = [
            [(piece_id, piece_id, _NO_MERGE_COST)] for piece_id in range(self._size)
        ]
        for piece, piece_id in ids.items():
            histories[piece_id] = [
                (ids[first], ids[last], cost)
                for first, last, cost in _compute_merge_history(piece, costs)
            ]
        self._starts = ragged.lengths_to_offsets(
            [len(history) for history in histories]
        )
        first_ids, last_ids, step_costs = zip(
            *(step for history in histories for step in history)
        )
        self._firsts = np.array(first_ids, np.int32)
        self._lasts = np.array(last_ids, np.int32)
        self._step_costs = np.array(step_costs, np.float32)
        self._reachable = self._firsts[self._starts[1:] - 1] == np.arange(self._size)
        merge_costs = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: cost
            for piece, cost in costs.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._joins = pd.Index(list(merge_costs), dtype=np.int64)
        self._join_costs = np.array([*merge_costs.values(), _NO_MERGE_COST], np.float32)
        self._known = None

    def weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return zero where a piece may follow the previous one, and infinity elsewhere."""
        if self._known is None:
            self._known = np.full(_PAIR_CACHE_SIZE, -1)
        # Direct-mapped cache: each slot stores its latest pair, with the result in the lowest bit.
        pair_keys = prev_pieces * self._size + pieces
        slots = pair_keys % _PAIR_CACHE_SIZE
        entries = self._known[slots]
        (misses,) = (entries >> 1 != pair_keys).nonzero()
        if len(misses):
            entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
                prev_pieces[misses], pieces[misses]
            )
            self._known[slots[misses]] = entries[misses]
        return np.where(entries & 1, 0.0, _NO_MERGE_COST)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair of adjacent pieces is a valid BPE encoding.

        Replays both merge histories, lowest cost first and leftmost on ties, and rejects the pair
        if a merge crosses the boundary between the pieces.
        """
        is_valid = self._reachable[left] & self._reachable[right]
        pending = np.arange(len(left))
        left = self._starts[left]
        right = self._starts[right]
        while len(pending):
            boundary_keys = (
                self._lasts[left].astype(np.int64) * self._size + self._firsts[right]
            )
            boundary_cost = self._join_costs[self._joins.get_indexer(boundary_keys)]
            left_cost = self._step_costs[left]
            right_cost = self._step_costs[right]
            crosses_boundary = (boundary_cost < left_cost) & (
                boundary_cost <= right_cost
            )
            is_valid[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.minimum(left_cost, right_cost) < _NO_MERGE_COST
            )
            left = left + (left_cost <= right_cost)
            right = right + (left_cost > right_cost)
            pending = pending[active]
            left = left[active]
            right = right[active]
        return is_valid


def _compute_merge_history(
    piece: str, costs: dict[str, float]
) -> list[tuple[str, str, float]]:
    symbols, history = list(piece), []
    while True:
        pair_costs = [
            costs.get(left + right, _NO_MERGE_COST) for left, right in pairwise(symbols)
        ]
        cost = min(pair_costs, default=_NO_MERGE_COST)
        history.append((symbols[0], symbols[-1], cost))
        if cost == _NO_MERGE_COST:
            return history
        merge_idx = pair_costs.index(cost)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
