"""SentencePiece encoding and decoding, with the same results as the `sentencepiece` library.

The model is compiled once into a `PieceTransducer`, which each task applies to its own partition.
No shuffle is required.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blotter.llm import ragged
from blotter.llm.frames import quoted_col, clean_text_col, with_computed_columns
from blotter.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE,
    UNKNOWN,
    PieceModel,
    read_piece_model,
)
from blotter.llm.piece_transducer import PieceTransducer

_SLICE_BYTES = 6 << 20
_UNDECODED_BYTE = re.compile("[\udc80-\udcfe]")
# Neither byte occurs in valid UTF-8. Mapping both to 0xFE frees 0xFF as a separator that prevents
# bytes on either side of a control id from decoding as one character.
_INVALID, _BARRIER = 0xFE, b"\xff"


def encode_pieces(
    documents: DataFrame, model_file: str, text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Tokenize `text_col`, adding `ids` (without BOS or EOS ids) and `n_tokens` columns.

    If `verify` is set, also add `round_trip`, which is true if the ids decode back to the text.
    It is false if normalisation is lossy (for example, U+2581 decodes as a space), or if the model
    has neither a piece nor byte fallback for some character.

    Null and empty texts produce no ids, and long texts are not truncated. All rows, including
    duplicates, are preserved with their other columns. Existing columns with the output names are
    replaced. Empty input returns an empty DataFrame.
    """
    model = read_piece_model(model_file)
    transducer = PieceTransducer(model)
    decoder = PieceDecoder(model)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = transducer.encode(texts)
        round_trip_cols = [pc.equal(decoder.decode(ids), texts)] if verify else []
        return [ids, ids.value_lengths(), *round_trip_cols]

    schema = "ids array<int>, n_tokens bigint" + ", round_trip boolean" * verify
    return with_computed_columns(
        documents, clean_text_col(text_col), encode_batch, schema, _SLICE_BYTES
    )


def decode_pieces(
    encoded_df: DataFrame, model_file: str, ids_col: str = "ids"
) -> DataFrame:
    """Decode `ids_col` into a `decoded` text column, replacing any existing column of that name.

    Null and empty arrays decode to an empty string. Control ids produce no text, null and
    out-of-vocabulary ids map to the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decoder = PieceDecoder(read_piece_model(model_file))
    input_col = quoted_col(ids_col).cast("array<bigint>")
    return with_computed_columns(
        encoded_df,
        input_col,
        lambda id_lists: [decoder.decode(id_lists)],
        "decoded string",
    )


class PieceDecoder:
    """Deterministic inverse of the transducer, mapping piece ids back to text.

    It has two states: the initial state, which strips the leading space added by the normaliser,
    and the state after the first piece. Models that collapse repeated spaces remain in the initial
    state while the pieces are single spaces.
    """

    def __init__(self, model: PieceModel):
        surfaces = [
            _piece_to_bytes(model, piece_id) for piece_id in range(len(model.pieces))
        ]
        strip_leading_space = model.adds_prefix or model.squeezes_spaces
        initial_surfaces = [
            surface[1:] if strip_leading_space and piece.startswith(SPACE) else surface
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self._surfaces = pa.array([*surfaces, *initial_surfaces], pa.binary())
        self._silent = np.array(model.types) == CONTROL
        self._is_byte = np.array(model.types) == BYTE
        self._unknown = model.types.index(UNKNOWN)
        collapse_spaces = model.squeezes_spaces and SPACE in model.pieces
        self._squeezed = model.pieces.index(SPACE) if collapse_spaces else None

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text."""
        vocab_size = len(self._silent)
        offsets = ragged.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        follows_byte = np.append(False, self._is_byte[ids])
        follows_byte[offsets] = False
        skip_mask = self._silent[ids] & ~follows_byte[:-1]
        ids = ids[~skip_mask]
        offsets = offsets - np.searchsorted(np.flatnonzero(skip_mask), offsets)
        ids[self._in_first_state(ids, offsets)] += vocab_size
        text_bytes = pc.binary_join(
            ragged.to_lists(self._surfaces.take(ids), offsets), b""
        )
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                data.decode(errors="surrogateescape") for data in text_bytes.to_pylist()
            )
            texts = (
                _UNDECODED_BYTE.sub("\N{REPLACEMENT CHARACTER}", text) for text in texts
            )
            return pa.array([text.replace("\udcff", "") for text in texts])

    def _in_first_state(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = last_idx = offsets[:-1]
        if self._squeezed is not None:
            non_space_idx = np.append(np.flatnonzero(ids != self._squeezed), len(ids))
            last_idx = non_space_idx[np.searchsorted(non_space_idx, starts)]
        return ragged.concat_ranges(
            starts, np.minimum(last_idx + 1, offsets[1:]) - starts
        )


def _piece_to_bytes(model: PieceModel, piece_id: int) -> bytes:
    if model.types[piece_id] == BYTE:
        return bytes([min(int(model.pieces[piece_id][1:-1], 16), _INVALID)])
    if model.types[piece_id] == CONTROL:
        return _BARRIER
    if model.types[piece_id] == UNKNOWN:
        return model.unknown_surface.encode()
    return model.pieces[piece_id].replace(SPACE, " ").encode()
