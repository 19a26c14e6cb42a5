"""Count byte-level BPE tokens with vectorized, rank-ordered merges.

Each batch of texts is pre-tokenized, and the distinct pre-tokens are stored as one ragged array of
symbols. Each iteration merges the lowest-ranked pair in every sequence at once and drops sequences
with no merges left. The token count is the number of remaining symbols; ids are not collected.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from blotter.llm import ragged
from blotter.llm.frames import clean_text_col, with_computed_columns
from blotter.llm.words import classify_bytes, split_texts, utf8_bytes

# Suffixes that the byte-level split pattern keeps attached to a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.uint32).max
_SLICE_BYTES = 6 << 20


def count_tokens(
    documents_df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns, matching the `tokenizers` library's counts.

    No special tokens are added, and one that appears in the text counts as a single token. Null and
    empty texts have zero tokens, and long texts are not truncated. All rows (including duplicates)
    and other columns are preserved; existing `n_bytes` and `n_tokens` columns are replaced. Empty
    input returns an empty DataFrame.
    """
    counter = TokenCounter(json.loads(Path(tokenizer_path).read_bytes()))
    return with_computed_columns(
        documents_df,
        clean_text_col(text_col),
        lambda texts: (pc.binary_length(texts), counter.count(texts)),
        "n_bytes bigint, n_tokens bigint",
        _SLICE_BYTES,
    )


class TokenCounter:
    """Token counter that stores a byte-level BPE tokenizer's merge table as arrays."""

    def __init__(self, tokenizer_config: dict):
        _require_plain_byte_bpe(tokenizer_config)
        vocab = tokenizer_config["model"]["vocab"]
        merges = tokenizer_config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._size = max(vocab.values()) + 1
        self._byte_ids = np.array(
            [vocab[symbol] for symbol in _byte_symbols()], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] * self._size + vocab[right] for left, right in pairs]
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )
        special_tokens = sorted(
            (token["content"] for token in tokenizer_config["added_tokens"]), key=len
        )
        self._special = "|".join(
            rf"\Q{content}\E" for content in reversed(special_tokens)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._special:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._special)
        offsets = ragged.lengths_to_offsets(segments.value_lengths().to_numpy())
        return (
            ragged.reduce_rows(
                np.add, self._count_ordinary(segments.flatten()) + 1, offsets
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pre_tokens = pre_tokenize(texts)
        dict_encoded = pre_tokens.values.dictionary_encode()
        token_counts = self._merge(*utf8_bytes(dict_encoded.dictionary))
        return ragged.reduce_rows(
            np.add, token_counts[dict_encoded.indices], pre_tokens.offsets.to_numpy()
        )

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the token count of each byte sequence.

        `ranks[i]` is the merge rank of the symbol pair at `i, i + 1`.
        """
        lengths = np.diff(offsets)
        token_counts = lengths.copy()
        active_rows = np.arange(len(lengths))
        symbols = self._byte_ids[data]
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        while len(active_rows):
            offsets = ragged.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_positions] = self._merged_ids[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            token_counts[active_rows] = lengths = lengths - np.diff(
                np.searchsorted(merge_positions, offsets)
            )
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_positions] = True
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merge_positions = np.flatnonzero(is_merged[keep_mask])
            active_rows = active_rows[can_merge]
            lengths = lengths[can_merge]
            for pair_positions in (merge_positions - 1, merge_positions):
                ranks[pair_positions] = self._ranks(symbols, pair_positions)
        return token_counts

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pair_keys = symbols[positions].astype(np.int64) * self._size + symbols.take(
            positions + 1, mode="clip"
        )
        # `get_indexer` returns -1 for unknown pairs, which wraps around to `_NO_MERGE` as uint32.
        return self._pairs.get_indexer(pair_keys).astype(np.uint32)


def pre_tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into pre-tokens, matching the byte-level split pattern.

    A pre-token is a run of letters, numbers or other symbols with an optional leading space, a run
    of whitespace, or a contraction.
    """
    data, offsets = utf8_bytes(texts)
    classes = classify_bytes(data, _classify_character)
    is_text_start = np.zeros(len(data) + 3, bool)
    is_text_start[offsets] = True
    is_token_start = is_text_start.copy()
    interior = slice(1, len(data))
    is_token_start[interior] |= classes[1:] != classes[:-1]

    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE) & is_token_start[interior] & ~is_text_start[interior]
    )
    is_token_start[last_space[data[last_space] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_token_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_token_start[: len(data)])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[
                ~is_text_start[matches + step]
                & (data.take(matches + step, mode="clip") == letter)
            ]
        is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return split_texts(data, offsets, is_token_start[: len(data)])


def _classify_character(character: str) -> int:
    """Classify a character by probing `tokenizers`, whose Unicode tables may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            char_class
            for char_class in probes
            if len(split(probes[char_class] + character)) == 1
        ),
        _SPACE,
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, leftmost first, in each run of consecutive positions (e.g. `aaaa`)."""
    run_offsets = ragged.run_offsets(positions - np.arange(len(positions)))
    return positions[ragged.positions_in_row(run_offsets) % 2 == 0]


def _byte_symbols() -> list[str]:
    """Map each byte to its vocabulary symbol: itself if printable, else the next from U+0100 up."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 255))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _require_plain_byte_bpe(tokenizer_config: dict) -> None:
    model = tokenizer_config["model"]
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer_config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in tokenizer_config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be counted.")
